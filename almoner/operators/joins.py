"""Many-to-few joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almoner.operators.skew import SALT_COLUMN, HotKeys, add_salt
from almoner.sizes import fits_broadcast


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    *,
    spread_by: str,
    hot: HotKeys | None = None,
    where: str | None = None,
) -> DataFrame:
    """Join `df` to a lookup table that has one or a few rows per key.

    `how` is ``left``, ``inner``, ``semi`` or ``anti``. A table within the session's broadcast
    threshold is left for Spark to broadcast. A larger one uses a shuffle join, with `hot` keys
    salted by the `spread_by` column. AQE can't handle the skew here: it won't split a join whose
    lookup side is already partitioned, as it is right after deduplication.
    `where` is an optional SQL predicate added to the join condition.
    """
    join_keys = [key]
    if not fits_broadcast(lookup_df) and (
        hot_values := (hot or HotKeys(df, key)).values
    ):
        df, lookup_df = add_salt(df, lookup_df, key, hot_values, spread_by)
        join_keys.append(SALT_COLUMN)
    if where is None:
        return df.join(lookup_df, join_keys, how).drop(SALT_COLUMN)
    aliases = {name: f"_table_{name}" for name in join_keys}
    join_condition = " AND ".join(
        f"{name} = {alias}" for name, alias in aliases.items()
    )
    joined_df = df.join(
        lookup_df.withColumnsRenamed(aliases),
        F.expr(f"{join_condition} AND ({where})"),
        how,
    )
    return joined_df.drop(SALT_COLUMN, *aliases.values())


def join_groups(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on grouping columns with null-safe equality, keeping the key columns of `left_df`."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in aliases.items()
    )
    joined_df = left_df.join(
        right_df.withColumnsRenamed(aliases), F.expr(join_condition), how
    )
    return joined_df.drop(*aliases.values())


def orphans(
    child_df: DataFrame,
    parent_df: DataFrame,
    key: str,
    *,
    spread_by: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the child rows whose `key` is null or has no match in `parent_df`."""
    parent_keys_df = parent_df.select(key).distinct()
    return lookup(child_df, parent_keys_df, key, "anti", spread_by=spread_by, hot=hot)


def join_as_of(
    df: DataFrame,
    versions_df: DataFrame,
    key: str,
    *,
    at: str,
    since: str,
    version: str,
    spread_by: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join each row to the highest `version` of its key that satisfies ``since <= at``.

    Adds all columns of `versions_df` except `key` and `since`; they are null if nothing matches.
    Both inputs are unioned and sorted in one window per key, so the cost scales with the sum of
    their sizes, not the product. Hot keys are salted, with their versions replicated to each salt.
    """
    value_columns = [
        version,
        *(c for c in versions_df.columns if c not in (key, since, version)),
    ]
    changes_df = (
        versions_df.where(f"{key} IS NOT NULL AND {since} IS NOT NULL")
        .groupBy(key, F.col(since).alias(at))
        .agg(F.max(F.struct(*value_columns)).alias("_change"))
    )
    hot = hot or HotKeys(df, key)
    salted_df, changes_df = add_salt(df, changes_df, key, hot.values, spread_by)
    as_of_window = (
        Window.partitionBy(key, SALT_COLUMN)
        .orderBy(at, F.isnull("_change"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        salted_df.unionByName(changes_df, allowMissingColumns=True)
        .withColumn("_state", F.max("_change").over(as_of_window))
        .where("_change IS NULL")
        .selectExpr(*df.columns, "_state.*")
    )
