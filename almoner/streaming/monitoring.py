"""Monitoring streams that process each record revision once, even if it is redelivered."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from almoner.concurrency import run_concurrently
from almoner.functions.numbers import decimal_sum
from almoner.functions.parsing import parse_amount
from almoner.operators.cleaning import add_batch_id
from almoner.operators.versions import deduplicate_by_key
from almoner.plans.extract import RECORDS, with_exact_amount
from almoner.plans.policy import DEFAULT_POLICY, Policy
from almoner.plans.registry import Registry, read_applied_fixes
from almoner.plans.transform import build_curation_records, route_records
from almoner.schema import Table
from almoner.scratch import materialize
from almoner.sources import Store
from almoner.streaming.feeds import MicroBatch, Sink, select_declared_columns
from almoner.tables import CURATION, DATE, LONG, TOTAL

CURATION_FEED = replace(CURATION, name="curation_feed", key=RECORDS.key)
COUNTED_REVISIONS = replace(RECORDS.only(), name="counted_revisions", optional=True)
CONTROL_TOTALS = Table(
    "daily_control_totals",
    {
        "change_day": DATE,
        "revisions": LONG,
        "late": LONG,
        "bad_amounts": LONG,
        "total_amount": TOTAL,
    },
    key=("change_day",),
    optional=True,
)


def feed_curation(
    records: DataFrame, source: Store, sink: Sink, policy: Policy = DEFAULT_POLICY
) -> StreamingQuery:
    """Append orphan and anomalous revisions to `CURATION_FEED`. Corrections never delete rows."""

    def process_batch(batch: MicroBatch) -> None:
        source.refresh()
        extracted_df = with_exact_amount(batch.rows)
        registry = Registry(source, policy, batch.extent, read_applied_fixes(sink.mart))
        routed_df = route_records(extracted_df, registry, per=["revision"])
        curation_df = build_curation_records(
            add_batch_id(routed_df, batch.run.batch_id)
        )
        unseen_df = _filter_unseen_revisions(
            curation_df, batch, sink.mart, CURATION_FEED
        )
        batch.transaction.write(CURATION_FEED, unseen_df)

    return sink.start(
        select_declared_columns(records, RECORDS), "stream curation", process_batch
    )


def keep_control_totals(
    records: DataFrame, sink: Sink, late_hours: int = 24
) -> StreamingQuery:
    """Maintain daily `CONTROL_TOTALS`. Late-arriving rows count towards their `updated_at` date."""

    def process_batch(batch: MicroBatch) -> None:
        revisions_df = deduplicate_by_key(batch.rows, RECORDS.key)
        metrics_df = revisions_df.withColumn(
            "amount", parse_amount("amount")
        ).selectExpr(
            *RECORDS.key,
            "to_date(updated_at) AS change_day",
            "1L AS revisions",
            f"if(arrived_at > updated_at + INTERVAL {late_hours} HOURS, 1L, 0L) AS late",
            "if(amount IS NULL, 1L, 0L) AS bad_amounts",
            "amount AS total_amount",
        )
        metrics_df = _filter_unseen_revisions(
            metrics_df, batch, sink.mart, COUNTED_REVISIONS
        )
        count_exprs = (
            F.sum(name).alias(name) for name in ("revisions", "late", "bad_amounts")
        )
        totals_df = (
            metrics_df.drop(*RECORDS.key)
            .unionByName(sink.mart.read(CONTROL_TOTALS))
            .groupBy("change_day")
            .agg(*count_exprs, decimal_sum("total_amount").alias("total_amount"))
        )
        run_concurrently(
            metrics_df.sparkSession,
            lambda: batch.transaction.write(COUNTED_REVISIONS, metrics_df),
            lambda: batch.transaction.overwrite(CONTROL_TOTALS, totals_df),
        )

    input_table = RECORDS.only("amount", "updated_at", "arrived_at")
    return sink.start(
        select_declared_columns(records, input_table), "stream totals", process_batch
    )


def _filter_unseen_revisions(
    df: DataFrame, batch: MicroBatch, mart: Store, seen_table: Table
) -> DataFrame:
    """Return the revisions that are not yet in `seen_table`."""
    seen_keys_df = batch.extent.stored_in(mart, seen_table.only())
    return materialize(df.join(seen_keys_df, list(seen_table.key), "anti"))
