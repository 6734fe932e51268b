"""Surrogate key generation and lookup by natural key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.operators.joins import lookup
from almoner.operators.ordering import with_positions
from almoner.operators.skew import HotKeys

UNKNOWN_MEMBER = -1
KEY_BUCKETS = 2**16


def max_surrogate_key(
    dimension_df: DataFrame, surrogate_key: str, floor: int = 0
) -> Column:
    """Return a scalar subquery for the greater of the maximum existing key and `floor`."""
    return dimension_df.selectExpr(f"greatest(max({surrogate_key}), {floor}L)").scalar()


def assign_consecutive_keys(
    incoming_df: DataFrame,
    dimension_df: DataFrame,
    natural_key: str,
    surrogate_key: str,
) -> DataFrame:
    """Assign consecutive surrogate keys to new dimension members, in natural key order."""
    new_df = incoming_df.select(natural_key).distinct()
    new_df = new_df.join(
        dimension_df.select(natural_key).distinct(), natural_key, "anti"
    )
    new_key = F.col("position") + max_surrogate_key(dimension_df, surrogate_key)
    return with_positions(new_df, [natural_key]).select(
        natural_key, new_key.alias(surrogate_key)
    )


def fill_missing_keys(
    members_df: DataFrame, natural_key: str, surrogate_key: str, max_key: Column
) -> DataFrame:
    """Fill null surrogate keys with unused keys greater than `max_key`, in a single pass.

    Members are hashed into buckets, and bucket ``i`` uses offsets ``i + 1``, ``i + 1 + KEY_BUCKETS``
    and so on. This leaves gaps, but avoids a global sort and is deterministic for the same members.
    """
    bucket_sql = f"pmod(xxhash64({natural_key}), {KEY_BUCKETS})"
    rank_sql = f"count_if({surrogate_key} IS NULL) OVER (PARTITION BY {bucket_sql} ORDER BY {natural_key})"
    new_key = max_key + F.expr(f"({rank_sql} - 1) * {KEY_BUCKETS} + {bucket_sql} + 1")
    return members_df.withColumn(surrogate_key, F.coalesce(surrogate_key, new_key))


def build_key_map(
    dimension_df: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Map each natural key to one surrogate key, using the smallest if there are duplicates."""
    return dimension_df.groupBy(natural_key).agg(
        F.expr(f"min({surrogate_key}) AS {surrogate_key}")
    )


def resolve_keys(
    df: DataFrame,
    dimension_df: DataFrame,
    natural_key: str,
    surrogate_key: str,
    *,
    spread_by: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the surrogate key, or `UNKNOWN_MEMBER` if unmatched. No row is dropped or duplicated."""
    key_map_df = build_key_map(dimension_df, natural_key, surrogate_key)
    keyed_df = lookup(df, key_map_df, natural_key, spread_by=spread_by, hot=hot)
    return keyed_df.fillna({surrogate_key: UNKNOWN_MEMBER})
