"""Deduplication of versioned records into current rows or SCD Type 2 history."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A window never sorts more than 2**13 versions of one key.
CHUNK_BITS = 13


def get_first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Return the first row per key by the SQL ordering `order_by`. Ties must be exact duplicates.

    Spark keeps one row per key on the map side of this window, so a key with millions of rows
    shuffles only one from each task.
    """
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(key_cols)} ORDER BY {order_by})"
    )
    return (
        df.selectExpr("*", f"{row_number_sql} AS _place")
        .where("_place = 1")
        .drop("_place")
    )


def get_latest_records(
    df: DataFrame, key: str, version_col: str = "revision"
) -> DataFrame:
    """Return the row with the highest version for each key."""
    return get_first_per_key(df, [key], f"{version_col} DESC")


def deduplicate_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per key, assuming that rows with the same key are exact duplicates."""
    return get_first_per_key(df, key_cols, key_cols[-1])


def flag_current(df: DataFrame, key: str, version_col: str = "revision") -> DataFrame:
    """Deduplicate versions and set ``is_current`` on the highest version of each key."""
    max_versions_df = df.groupBy(key).agg(
        F.expr(f"max({version_col}) AS {version_col}")
    )
    # Include the version in the join key to avoid skew from keys with very many versions.
    return (
        deduplicate_by_key(df, [key, version_col])
        .join(
            max_versions_df.selectExpr("*", "true AS is_current"),
            [key, version_col],
            "left",
        )
        .fillna({"is_current": False})
    )


def get_latest_with_counts(
    df: DataFrame, key: str, version_col: str = "revision"
) -> DataFrame:
    """Return each key's latest record with its distinct ``versions`` and ``deliveries`` counts.

    ``deliveries`` counts all rows, including duplicates. Versions are counted with 64-bit bitmaps.
    One bitmap usually covers all versions, in which case the second aggregation needs no shuffle.
    """
    values_sql = ", ".join(column for column in df.columns if column != key)
    word_index = (
        [F.shiftright(version_col, 6)]
        if _get_version_range(df, version_col) >= 64
        else []
    )
    partial_agg_df = df.groupBy(key, *word_index).agg(
        F.expr(f"max_by(struct({values_sql}), {version_col}) AS _row"),
        F.expr(f"bit_count(bit_or(shiftleft(1L, {version_col} & 63))) AS versions"),
        F.expr("count(*) AS deliveries"),
    )
    return (
        partial_agg_df.groupBy(key)
        .agg(
            F.expr(f"max_by(_row, _row.{version_col}) AS _row"),
            F.expr("sum(versions) AS versions"),
            F.expr("sum(deliveries) AS deliveries"),
        )
        .selectExpr(key, "_row.*", "versions", "deliveries")
    )


def build_scd2_history(
    df: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    timestamp_col: str,
    version_col: str = "revision",
) -> DataFrame:
    """Build an SCD Type 2 history, merging consecutive versions with the same `tracked_cols`.

    Returns `key`, the period's first `version_col`, `tracked_cols`, ``valid_from``, ``valid_to``
    and ``is_current``. ``valid_from`` is the running maximum of `timestamp_col`, so it never
    decreases even if the source timestamps are out of order.
    """
    use_chunks = _get_version_range(df, version_col) >= 2**CHUNK_BITS
    state_sql = f"struct({', '.join(tracked_cols)})"
    versions_df = deduplicate_by_key(
        df.select(key, version_col, timestamp_col, *tracked_cols), [key, version_col]
    )

    previous_exprs = {
        "_previous": f"struct({version_col}, {state_sql} AS state)",
        "_clock": timestamp_col,
    }
    changes_df = (
        _with_preceding_max(versions_df, key, version_col, previous_exprs, use_chunks)
        .where(f"NOT _previous.state <=> {state_sql}")
        .selectExpr(
            key,
            version_col,
            *tracked_cols,
            f"greatest(_clock, {timestamp_col}) AS valid_from",
        )
    )
    reverse_order = f"-CAST({version_col} AS BIGINT)"
    next_exprs = {"_next": f"struct({reverse_order}, valid_from)"}
    return _with_preceding_max(
        changes_df, key, reverse_order, next_exprs, use_chunks
    ).selectExpr(
        *changes_df.columns,
        "_next.valid_from AS valid_to",
        "_next IS NULL AS is_current",
    )


def _get_version_range(df: DataFrame, version_col: str) -> int:
    """Return the maximum version minus the minimum, which bounds the versions per key."""
    return (
        df.selectExpr(
            f"CAST(max({version_col}) AS BIGINT) - min({version_col})"
        ).first()[0]
        or 0
    )


def _with_preceding_max(
    df: DataFrame,
    key: str,
    order_by: str,
    value_exprs: Mapping[str, str],
    use_chunks: bool,
) -> DataFrame:
    """Add the maximum of each SQL expression over the preceding rows with the same key.

    `order_by` must be an integer expression. If `use_chunks` is set, each key's rows are chunked by
    `order_by`, and a second window over the chunk maxima carries the running maximum across chunks.
    """

    def build_running_max(window, expressions):
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: F.max(F.expr(expr)).over(frame) for name, expr in expressions.items()
        }

    if not use_chunks:
        return df.withColumns(
            build_running_max(
                Window.partitionBy(key).orderBy(F.expr(order_by)), value_exprs
            )
        )

    df = df.withColumn("_chunk", F.shiftright(F.expr(order_by), CHUNK_BITS))
    carry_cols = {f"_carried{name}": name for name in value_exprs}
    carry_df = (
        df.groupBy(key, "_chunk")
        .agg(*(F.expr(f"max({expr}) AS {name}") for name, expr in value_exprs.items()))
        .withColumns(
            build_running_max(Window.partitionBy(key).orderBy("_chunk"), carry_cols)
        )
        .drop(*value_exprs)
        .dropna(how="all", subset=list(carry_cols))
    )
    chunk_window = Window.partitionBy(key, "_chunk").orderBy(F.expr(order_by))
    return (
        df.withColumns(build_running_max(chunk_window, value_exprs))
        .join(carry_df, [key, "_chunk"], "left")
        .withColumns(
            {
                name: F.greatest(name, carry_col)
                for carry_col, name in carry_cols.items()
            }
        )
        .drop("_chunk", *carry_cols)
    )
