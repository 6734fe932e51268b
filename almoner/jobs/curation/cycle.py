"""End-to-end load, curation and restatement on one mart, simulating weeks of operation."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.errors import ReconciliationError
from almoner.functions.numbers import decimal_sum
from almoner.jobs.curation.release import release_and_load
from almoner.jobs.modelling.repairs import restate_moves
from almoner.jobs.quality.mart_checks import compare_with_source
from almoner.jobs.targets import open_target
from almoner.plans import Coordinator
from almoner.plans.audit import AuditRecord, read_cursor
from almoner.plans.policy import DEFAULT_POLICY, Policy
from almoner.plans.registry import Registry, read_applied_fixes
from almoner.plans.star import aggregate_facts_by_member
from almoner.sources import Store, open_store
from almoner.tables import FACTS


def curated_load_cycle(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    cut: datetime = datetime(2025, 1, 1),
    lookback: timedelta = timedelta(days=7),
) -> DataFrame:
    """Load up to `cut`, release, load the increment twice and restate; report metrics per stage.

    The report shows that curator fixes persist (``fixed_facts``) and that each stage sets its batch
    id only on the facts it changed (``stamped``). Raises `ReconciliationError` if the final mart
    does not match the source.
    """
    source_store = open_store(spark, source)
    mart = open_target(spark, target)

    def load_increment() -> AuditRecord:
        since_cutoff = read_cursor(mart) - cut
        return Coordinator(
            source_store, mart, policy, lookback=since_cutoff + lookback
        ).run_batch()

    stages = {
        "load": lambda: Coordinator(source_store, mart, policy).run_batch(until=cut),
        "release": lambda: release_and_load(source_store, mart, policy),
        "increment": load_increment,
        "repeat": load_increment,
        "restate": lambda: restate_moves(source_store, mart, policy).run,
    }
    reports = [
        _build_report(name, stage(), source_store, mart, policy)
        for name, stage in stages.items()
    ]
    if (
        mismatch_count := compare_with_source(source_store, mart, policy)
        .where("finding IS NOT NULL")
        .count()
    ):
        raise ReconciliationError(
            f"the mart disagrees with the source on {mismatch_count} records"
        )
    return reduce(DataFrame.unionByName, reports)


def _build_report(
    stage: str, run: AuditRecord, source: Store, mart: Store, policy: Policy
) -> DataFrame:
    """Summarise the current fact table snapshot, regardless of when the result is evaluated."""
    batch_fact_count = f"count_if(batch_id = '{run.batch_id}') AS stamped"
    totals = aggregate_facts_by_member(
        mart, mart.read(FACTS), person=["beneficiary_id"], measures=[batch_fact_count]
    )
    fixed_beneficiaries = Registry(
        source, policy, fixes=read_applied_fixes(mart)
    ).people.where("is_fixed")
    return totals.join(
        fixed_beneficiaries.select("beneficiary_id", "is_fixed"),
        "beneficiary_id",
        "left",
    ).agg(
        F.lit(stage).alias("stage"),
        F.expr("coalesce(sum(grants), 0) AS facts"),
        decimal_sum("amount").alias("total_amount"),
        F.expr("coalesce(sum(grants) FILTER (WHERE is_fixed), 0) AS fixed_facts"),
        F.expr("coalesce(sum(stamped), 0) AS stamped"),
    )
