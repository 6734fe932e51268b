"""Source extraction jobs: filtered, historical, incremental, paginated and latest per key."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.operators.versions import (
    flag_current,
    get_latest_with_counts,
    deduplicate_by_key,
)
from almoner.plans.audit import read_cursor
from almoner.plans.extract import CURSOR_COLUMN
from almoner.sources import Span, Throttle, open_store
from almoner.tables import AID_RECORDS, BENEFICIARIES


def source_scan(spark: SparkSession, source: str, year: int = 2025) -> DataFrame:
    """Read the raw registry rows updated in `year`, using column pruning and predicate pushdown."""
    table = BENEFICIARIES.only(
        "full_name", "address", "accounts", "raw_score", CURSOR_COLUMN
    )
    year_span = Span(
        CURSOR_COLUMN,
        datetime.max.replace(year=year - 1),
        datetime.max.replace(year=year),
    )
    df = open_store(spark, source).read(table, year_span)
    return df.selectExpr(
        *table.key, "full_name", "address.place", "accounts", "raw_score", CURSOR_COLUMN
    )


def extract_history(
    spark: SparkSession, source: str, until: datetime = datetime(2024, 10, 1)
) -> DataFrame:
    """Extract all revisions up to `until` or with a null timestamp, for an initial load or rebuild.

    ``is_current`` flags each record's latest revision as of `until`.
    """
    history_span = Span(CURSOR_COLUMN, until=until, nulls=True)
    df = open_store(spark, source).read(AID_RECORDS.without("arrived_at"), history_span)
    return flag_current(df, "aid_id")


def extract_incremental(
    spark: SparkSession,
    source: str,
    mart: str | None = None,
    until: datetime = datetime(2024, 10, 1),
    lookback: timedelta = timedelta(days=7),
) -> DataFrame:
    """Extract revisions from the mart's cursor minus `lookback` up to `until`.

    The lookback window catches late-arriving rows committed after the previous run read the source.
    Rows in that window are flagged ``in_lookback``.
    """
    cursor = read_cursor(open_store(spark, mart or source))
    table = AID_RECORDS.only(
        "beneficiary_id", "amount", "granted_on", CURSOR_COLUMN, "arrived_at"
    )
    df = open_store(spark, source).read(
        table, Span(CURSOR_COLUMN, cursor and cursor - lookback, until)
    )
    in_lookback = Span(CURSOR_COLUMN, until=cursor).spark_sql() if cursor else "false"
    return deduplicate_by_key(df, table.key).selectExpr(
        "*", f"{in_lookback} AS in_lookback"
    )


def extract_paged(
    spark: SparkSession,
    source: str,
    ids_per_page: int = 1000,
    throttle: Throttle = Throttle(),
) -> DataFrame:
    """Read all records with throttling and return a manifest with one row per id range.

    The manifest's row counts sum to the table's, which shows that each row was read once. Database
    sources are read in key ranges of bounded size. Folder sources use file splits of that size,
    because key ranges would rescan the same files for every page.
    """
    df = open_store(spark, source, throttle).read(AID_RECORDS.only(CURSOR_COLUMN))
    # Integer floor division stays exact for negative ids and ids above 2**53.
    page_no = f"aid_id div {ids_per_page} - if(mod(aid_id, {ids_per_page}) < 0, 1, 0) AS page_no"
    # Count distinct ids with 64-bit bitmaps to reduce the number of rows shuffled.
    buckets_df = df.groupBy(F.expr(page_no), F.shiftright("aid_id", 6)).agg(
        F.expr("count(*) AS row_count"),
        F.expr("bit_count(bit_or(shiftleft(1L, CAST(aid_id & 63 AS INT)))) AS records"),
        F.expr("min(aid_id) AS first_id"),
        F.expr("max(aid_id) AS last_id"),
        F.expr(f"max({CURSOR_COLUMN}) AS last_updated_at"),
    )
    return buckets_df.groupBy("page_no").agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("sum(records) AS records"),
        F.expr("min(first_id) AS first_id"),
        F.expr("max(last_id) AS last_id"),
        F.expr("max(last_updated_at) AS last_updated_at"),
    )


def latest_per_key(spark: SparkSession, source: str) -> DataFrame:
    """Return each record's latest revision, with counts of its revisions and superseded rows."""
    table = AID_RECORDS.only(
        "beneficiary_id", "aid_label", "amount", "granted_on", CURSOR_COLUMN
    )
    latest_df = get_latest_with_counts(open_store(spark, source).read(table), "aid_id")
    return latest_df.selectExpr(
        *table.columns, "versions revisions", "deliveries - 1 superseded"
    )
