"""Hot key detection and salting to mitigate data skew."""

from collections.abc import Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.sizes import get_shuffle_partitions

SALT_COLUMN = "_salt"
SAMPLE_FRACTION = 0.01
# Keys with fewer rows than this do not overload a task.
HOT_ROWS = 50_000
# No key outside the 256 most frequent can account for more than 1/256 of the rows.
MAX_HOT_KEYS = 256


class HotKeys:
    """The most frequent values of a column, including null, sampled lazily.

    Hot keys affect only partitioning, never results, so they can be sampled from a cheaper
    DataFrame with similar keys, such as a raw table instead of its latest records.
    """

    def __init__(self, rows: DataFrame, key: Column | str):
        self._rows = rows
        self._key = key

    @cached_property
    def values(self) -> list[Any]:
        sample_df = (
            self._rows.select(self._key).toDF("key").sample(SAMPLE_FRACTION, seed=0)
        )
        hot_keys_df = (
            sample_df.groupBy("key")
            .count()
            .where(f"count >= {HOT_ROWS * SAMPLE_FRACTION}")
        )
        return [
            row.key for row in hot_keys_df.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
        ]


def add_salt(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: Sequence[Any],
    spread_by: str,
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT_COLUMN` to both DataFrames for a salted join on ``(key, SALT_COLUMN)``.

    Rows with a hot or null key are salted with a hash of the `spread_by` column, which is
    deterministic across task retries. Only the hot keys' rows in `lookup_df` are replicated.
    """
    # Use several salts per partition to reduce imbalance when salts hash to the same partition.
    num_salts = 4 * get_shuffle_partitions(rows.sparkSession)
    is_hot = F.col(key).isin([value for value in hot_keys if value is not None])
    salt = F.expr(f"CAST(pmod(xxhash64({spread_by}), {num_salts}) AS INT)")
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    return (
        rows.withColumn(SALT_COLUMN, F.when(is_hot | F.isnull(key), salt).otherwise(0)),
        lookup_df.withColumn(SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt))),
    )
