"""Row numbers, ranks and lag values for groups too large for one task.

A window function sorts each group in a single task. These operators range-partition the data
evenly, process each partition separately, and carry one summary row per partition to the next.
"""

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.operators.joins import join_groups, lookup
from almoner.operators.skew import HotKeys
from almoner.scratch import materialize
from almoner.sizes import get_shuffle_partitions

_RANGE = "_range"
_INDEX = "_index"


def with_positions(
    df: DataFrame, order_by: Sequence[Column | str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``group_size``.

    Rows that tie on `order_by` get consecutive positions in nondeterministic order.
    """
    ranges_df = _assign_sort_ranges(df, [*group_by, *order_by])
    if group_by:
        partition_sql = f"PARTITION BY {', '.join(group_by)}"
        offsets_df = (
            ranges_df.groupBy(*group_by, _RANGE)
            .agg(F.expr("count(*) AS _size"), F.expr(f"min({_INDEX}) AS _first"))
            .selectExpr(
                *group_by,
                _RANGE,
                f"sum(_size) OVER ({partition_sql} ORDER BY {_RANGE}) - _size - _first AS _offset",
                f"sum(_size) OVER ({partition_sql}) AS group_size",
            )
        )
        indexed_df = join_groups(ranges_df, offsets_df, [*group_by, _RANGE])
    else:
        sizes = dict(ranges_df.groupBy(_RANGE).count().collect())
        range_ids = range(max(sizes, default=0) + 1)
        offsets = list(accumulate((sizes.get(n, 0) for n in range_ids), initial=0))
        indexed_df = ranges_df.selectExpr(
            "*", f"{_range_lookup_sql(offsets)} _offset", f"{offsets[-1]}L group_size"
        )
    return indexed_df.selectExpr(
        *df.columns, f"_offset + {_INDEX} + 1 AS position", "group_size"
    )


def rank_descending(
    df: DataFrame, value_col: str, output_col: str, *, tie_break: str
) -> DataFrame:
    """Add the rank as `output_col`: one plus the count of rows with a greater non-null `value_col`.

    Ties share a rank. The `tie_break` column only distributes a large set of tied rows over tasks.
    """
    numbered_df = with_positions(df, [F.desc(value_col), tie_break])
    ranks_df = numbered_df.groupBy(value_col).agg(F.min("position").alias(output_col))
    return lookup(numbered_df, ranks_df, value_col, spread_by=tie_break).selectExpr(
        *df.columns, output_col
    )


def with_previous(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    *,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's `order_by` values, null for the first row.

    Non-skewed groups use a regular window. Hot groups are range-partitioned, and each partition
    gets a copy of the previous partition's last row. Pass `probe` to detect hot keys from a
    DataFrame that is cheaper to read.
    """
    sort_key = F.struct(*order_by)
    group_hash = F.xxhash64(*group_by)

    def with_lag(input_df: DataFrame, *extra_partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*group_by, *extra_partition_cols).orderBy(*order_by)
        return input_df.withColumn("previous", F.lag(sort_key).over(window))

    hot_keys = HotKeys(df if probe is None else probe, group_hash).values
    if not hot_keys:
        return with_lag(df)

    df = materialize(df)
    ranges_df = _assign_sort_ranges(
        df.where(group_hash.isin(hot_keys)), [*group_by, *order_by]
    )
    last_row = F.max_by(F.struct(*df.columns), F.struct(*group_by, *order_by))
    last_rows_df = materialize(ranges_df.groupBy(_RANGE).agg(last_row.alias("_last")))
    nonempty_ranges = sorted(row[0] for row in last_rows_df.select(_RANGE).collect())
    next_range = dict(pairwise(nonempty_ranges))
    target_ranges = [
        next_range.get(n, -1) for n in range(max(nonempty_ranges, default=0) + 1)
    ]
    overlap_df = last_rows_df.selectExpr(
        "_last.*", f"{_range_lookup_sql(target_ranges)} AS {_RANGE}", "true AS _lent"
    )
    # Hot groups compress so well that size-based coalescing would merge their partitions again.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    ranges_df = ranges_df.unionByName(overlap_df, allowMissingColumns=True).repartition(
        num_partitions, _RANGE
    )
    hot_df = with_lag(ranges_df, _RANGE)
    return with_lag(df.where(~group_hash.isin(hot_keys))).unionByName(
        hot_df.where("_lent IS NULL").drop(_RANGE, _INDEX, "_lent")
    )


def _assign_sort_ranges(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by `order_by` and add each row's partition id and index in that partition.

    The result is materialized because Spark resamples the range boundaries on every action.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # The lower 33 bits of this id are the row index within the partition.
    index_sql = f"monotonically_increasing_id() & {2**33 - 1}L AS {_INDEX}"
    return materialize(
        sorted_df.selectExpr("*", f"spark_partition_id() AS {_RANGE}", index_sql)
    )


def _range_lookup_sql(values: Sequence[int]) -> str:
    """Build SQL that indexes `values`, one entry per range partition, by the row's partition id."""
    return f"array({', '.join(f'{value}L' for value in values)})[{_RANGE}]"
