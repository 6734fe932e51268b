"""Trace batch lineage and detect rows missed by incremental loads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.numbers import decimal_sum
from almoner.operators.intervals import meet_windows
from almoner.operators.joins import lookup
from almoner.operators.versions import deduplicate_by_key
from almoner.plans.audit import SUCCESS_FILTER, read_runs, read_successful_batches
from almoner.plans.extract import CURSOR_COLUMN
from almoner.sources import Span, open_store
from almoner.tables import AID_RECORDS, FACTS, PEOPLE


def mart_scan(spark: SparkSession, mart: str) -> DataFrame:
    """Return committed facts, excluding rows left by an earlier loader's failed batches."""
    mart_store = open_store(spark, mart)
    facts = mart_store.read(FACTS)
    successful_batches = read_successful_batches(mart_store)
    return FACTS.conform(
        lookup(facts, successful_batches, "batch_id", "semi", spread_by="aid_id")
    )


def stamp_batch(spark: SparkSession, source: str, mart: str | None = None) -> DataFrame:
    """Tag each revision with the first successful batch whose window covers it, or ``pending``."""
    revisions = open_store(spark, source).read(AID_RECORDS.only(CURSOR_COLUMN))
    runs = read_runs(open_store(spark, mart or source)).where(SUCCESS_FILTER)
    first_run = F.expr("min(struct(started_at, batch_id)) AS run")
    batch_id = F.expr(
        "coalesce(min(if(covered, run, NULL)).batch_id, 'pending') AS batch_id"
    )
    return (
        _join_run_windows(revisions, runs, first_run)
        .groupBy(*revisions.columns)
        .agg(batch_id)
    )


def rows_missed_by_cursor(
    spark: SparkSession, source: str, mart: str | None = None
) -> DataFrame:
    """Return revisions behind the cursor that no successful run could have read.

    The ``cause`` is a null change timestamp, a commit after the covering run started, or a gap
    between windows. Later incremental loads will not pick up these rows.
    """
    revisions = open_store(spark, source).read(
        AID_RECORDS.only(CURSOR_COLUMN, "arrived_at")
    )
    runs = read_runs(open_store(spark, mart or source)).where(SUCCESS_FILTER)
    high_watermark = runs.selectExpr("max(cursor_hi)").scalar()
    candidates = revisions.where(
        F.isnull(CURSOR_COLUMN) | (F.col(CURSOR_COLUMN) <= high_watermark)
    )
    cause = f"""CASE WHEN {CURSOR_COLUMN} IS NULL THEN 'no_cursor'
                     WHEN last_start IS NULL THEN 'window_gap'
                     WHEN last_start < arrived_at THEN 'late_commit' END"""
    return (
        _join_run_windows(candidates, runs, F.expr("max(started_at) AS started_at"))
        .groupBy(*revisions.columns)
        .agg(F.expr("max(if(covered, started_at, NULL)) AS last_start"))
        .selectExpr(*AID_RECORDS.key, f"{cause} AS cause", CURSOR_COLUMN, "arrived_at")
        .where("cause IS NOT NULL")
    )


def lookback_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Report the lookback window a load needs to capture late-arriving revisions.

    A revision is late if it arrived more than an hour after its change timestamp. Returns one row
    per ``lookback_hours`` bucket (powers of two, starting at 2) with the number of revisions that
    need that lookback and the cumulative share of late revisions it is guaranteed to capture.
    """
    revisions = open_store(spark, source).read(
        AID_RECORDS.only(CURSOR_COLUMN, "arrived_at"), Span(CURSOR_COLUMN)
    )
    delay = f"arrived_at - {CURSOR_COLUMN}"
    hours_late = f"({delay} - INTERVAL 1 MICROSECOND) div INTERVAL 1 HOUR"
    required_lookback = f"shiftleft(1L, length(bin({hours_late})))"
    # Collecting the counts into one array is safe: there are at most about 30 power-of-two buckets.
    return (
        deduplicate_by_key(revisions.where(f"{hours_late} > 0"), AID_RECORDS.key)
        .groupBy(F.expr(f"{required_lookback} AS lookback_hours"))
        .agg(F.expr("count(*) AS revisions"))
        .selectExpr(
            "sort_array(collect_list(struct(*))) AS steps", "sum(revisions) AS total"
        )
        .selectExpr(
            "steps.revisions AS counts", "total", "posexplode(steps) AS (n, step)"
        )
        .selectExpr(
            "step.*",
            "reduce(slice(counts, 1, n + 1), 0L, (a, b) -> a + b) / total AS share_caught",
        )
    )


def _join_run_windows(
    revisions: DataFrame, runs: DataFrame, agg_expr: Column
) -> DataFrame:
    return meet_windows(
        revisions,
        CURSOR_COLUMN,
        runs,
        "cursor_lo",
        "cursor_hi",
        spread_by="aid_id",
        fold=[agg_expr],
    )


def batch_lineage(spark: SparkSession, mart: str) -> DataFrame:
    """Summarise each batch's attempts, latest status, fact and person counts, and total amount."""
    mart_store = open_store(spark, mart)
    runs = read_runs(mart_store).selectExpr(
        "batch_id", "attempt", "status", "started_at"
    )
    facts = mart_store.read(FACTS.only("batch_id", "amount")).groupBy("batch_id")
    facts = facts.agg(
        F.expr("count(*) AS facts"), decimal_sum("amount").alias("amount")
    )
    members = mart_store.read(PEOPLE.only("batch_id")).groupBy("batch_id")
    members = members.agg(F.expr("count(*) AS members"))
    return (
        runs.unionByName(facts, allowMissingColumns=True)
        .unionByName(members, allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(
            F.expr("count(attempt) AS attempts"),
            F.expr("count_if(status = 'FAILED') AS failures"),
            F.expr("max_by(status, attempt) AS last_status"),
            F.expr("min(started_at) AS first_started_at"),
            F.expr("coalesce(sum(facts), 0) AS facts"),
            F.expr("coalesce(sum(members), 0) AS members"),
            decimal_sum("amount").alias("total_amount"),
        )
    )
