"""Exact quantiles of groups of any size, without sorting or shuffling their rows."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.operators.joins import join_groups
from almoner.scratch import materialize_with_metrics

# The first histogram is logarithmic, with buckets 1% wide. Subsequent histograms are linear.
CELLS_PER_E_FOLD = 100
MAX_LINEAR_BUCKETS = 2**20


def exact_quantile(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantile: Fraction,
    output_col: str,
) -> DataFrame:
    """Return the ``ceil(quantile * n)``-th smallest `value_col` per group of n non-null numbers.

    Each pass builds a histogram with a bounded number of buckets and narrows the search to the
    bucket containing the target rank, until it has one distinct value. Two passes usually suffice.
    """
    partition_sql = f"PARTITION BY {', '.join(group_by)}"
    values_df = df.selectExpr(*group_by, f"{value_col} AS _value")
    candidates_df = values_df.selectExpr("*", "CAST(NULL AS BIGINT) AS _position")
    bucket_sql = f"floor(asinh(_value) * {CELLS_PER_E_FOLD})"
    numer = quantile.numerator
    denom = quantile.denominator
    rank_sql = f"greatest((sum(_rows) OVER ({partition_sql}) * {numer} + {denom - 1}) div {denom}, 1)"
    while True:
        target_buckets_df = (
            candidates_df.groupBy(
                *group_by, "_position", F.expr(f"{bucket_sql} AS _cell")
            )
            .agg(
                *map(
                    F.expr, ("count(*) _rows", "min(_value) _low", "max(_value) _high")
                )
            )
            .withColumn(
                "_below",
                F.expr(f"sum(_rows) OVER ({partition_sql} ORDER BY _cell) - _rows"),
            )
            .withColumn(
                "_position", F.expr(f"coalesce(_position, {rank_sql}) - _below")
            )
            .where("_position BETWEEN 1 AND _rows")
            .selectExpr(*group_by, "_position", "_low", "_high")
        )
        target_buckets_df, metrics = materialize_with_metrics(
            target_buckets_df, undecided="count_if(_low < _high)"
        )
        if not metrics["undecided"]:
            return target_buckets_df.selectExpr(*group_by, f"_low AS {output_col}")
        candidates_df = join_groups(values_df, target_buckets_df, group_by).where(
            "_value BETWEEN _low AND _high"
        )
        bucket_sql = f"floor(try_divide(double(_value - _low), double(_high - _low)) * {MAX_LINEAR_BUCKETS})"
