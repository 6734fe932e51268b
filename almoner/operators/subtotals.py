"""Subtotals over grouping sets, with an exact distinct id count for each."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rollup(columns: Sequence[str]) -> list[Sequence[str]]:
    """Return the ROLLUP grouping sets: every prefix of `columns`, from longest to empty."""
    return [columns[:size] for size in range(len(columns), -1, -1)]


def cube(columns: Sequence[str]) -> list[Sequence[str]]:
    """Return the CUBE grouping sets: every subset of `columns`, largest first."""
    return [
        cols
        for size in range(len(columns), -1, -1)
        for cols in combinations(columns, size)
    ]


def compute_subtotals(
    df: DataFrame,
    grouping_sets: Sequence[Sequence[str]],
    sum_cols: Sequence[str],
    id_col: str,
) -> DataFrame:
    """Sum `sum_cols` and count ``distinct_ids`` for each group in each grouping set.

    ``depth`` is the number of columns in the grouping set. The first set must contain all grouping
    columns. Columns omitted from a set are null.

    A regular distinct count would shuffle every id once per grouping set. Instead, ids are first
    packed into 64-bit bitmaps, and only the bitmaps are replicated per set.
    """
    columns = list(grouping_sets[0])
    sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in sum_cols]
    word_index = F.expr(f"shiftright({id_col}, 6) AS _word")
    bitmask_sql = f"shiftleft(1L, CAST({id_col} & 63 AS INT))"
    depth = F.expr(f"{len(columns)} - bit_count(grouping_id()) AS depth")
    return (
        df.groupBy(*columns, word_index)
        .agg(F.expr(f"bit_or({bitmask_sql}) AS _bits"), *sum_exprs)
        .groupingSets([[*cols, "_word"] for cols in grouping_sets], *columns, "_word")
        .agg(depth, F.expr("bit_count(bit_or(_bits)) AS _ids"), *sum_exprs)
        .groupBy("depth", *columns)
        .agg(F.expr("coalesce(sum(_ids), 0) AS distinct_ids"), *sum_exprs)
    )
