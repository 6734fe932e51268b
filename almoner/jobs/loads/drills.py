"""Recovery drills that inject faults into a real load and report the mart state readers see.

Atomic publishing depends on the target's storage, so run these against any new kind of target
before using it for the mart.
"""

from collections import Counter
from collections.abc import Mapping
from contextlib import suppress
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.concurrency import run_concurrently
from almoner.errors import TransientError
from almoner.functions.numbers import decimal_sum
from almoner.jobs.targets import target_location
from almoner.operators.joins import lookup
from almoner.plans import Backoff, Coordinator
from almoner.plans.audit import SUCCESS_FILTER, AuditRecord
from almoner.plans.load import StepListener, ignore_step
from almoner.plans.policy import DEFAULT_POLICY, Policy
from almoner.sources import open_store
from almoner.tables import AUDIT, CURATION, FACTS, PEOPLE, PLACES


class SimulatedCrash(BaseException):
    """Simulates a killed process, bypassing error logging and cleanup handlers."""


def inject_faults(faults: Mapping[tuple[str, int], BaseException]) -> StepListener:
    """Return a listener that raises ``faults[step, n]`` the n-th time that step starts."""
    step_counts = Counter()

    def listener(step: str) -> None:
        step_counts[step] += 1
        if (step, step_counts[step]) in faults:
            raise faults[step, step_counts[step]]

    return listener


def retry_after_failure(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    cutoff: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Load two batches, failing the second twice, and return the mart state after each attempt.

    One failure occurs during extraction, and the other between the dimension and fact loads.
    """
    location = target_location(spark, target)
    batch_numbers = {}
    snapshots = []

    def capture_snapshot(audit_record: AuditRecord) -> None:
        batch_no = batch_numbers.setdefault(
            audit_record.batch_id, len(batch_numbers) + 1
        )
        facts = open_store(spark, location).read(FACTS)
        totals = facts.agg(
            F.expr("count(*) AS facts"), decimal_sum("amount").alias("total_amount")
        )
        attempt_columns = (
            f"{batch_no} batch_no",
            f"'{audit_record.batch_id}' batch_id",
            f"{audit_record.attempt} attempt",
        )
        snapshots.append(totals.selectExpr("*", *attempt_columns))

    faults = {
        ("extract", 2): TransientError("drill: connection to the source lost"),
        ("facts", 2): TransientError("drill: connection to the mart lost"),
    }
    mart = open_store(spark, location)
    Coordinator(
        open_store(spark, source),
        mart,
        policy,
        Backoff(first_wait=0.05),
        on_step=inject_faults(faults),
        on_attempt=capture_snapshot,
    ).run_batches([cutoff, None])

    attempts = mart.read(AUDIT).join(
        reduce(DataFrame.unionByName, snapshots), list(AUDIT.key)
    )
    return attempts.selectExpr(
        "batch_no",
        "attempt",
        "status",
        "facts",
        "total_amount",
        "batch_id",
        "wait_seconds",
    )


def restart_after_stop(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    cutoffs: tuple[datetime, ...] = (datetime(2024, 10, 1), datetime(2025, 5, 1)),
) -> DataFrame:
    """Crash a series of loads just before its second batch is published, then restart it.

    Returns each record's destination table and the batch that loaded it.
    """
    location = target_location(spark, target)

    def run_loads(on_step: StepListener = ignore_step) -> None:
        stores = open_store(spark, source), open_store(spark, location)
        Coordinator(*stores, policy, on_step=on_step).run_batches([*cutoffs, None])

    with suppress(SimulatedCrash):
        run_loads(inject_faults({("publish", 2): SimulatedCrash()}))
    run_loads()

    mart = open_store(spark, location)
    cutoffs_passed = " + ".join(
        f"if(cursor_lo >= TIMESTAMP_NTZ '{cutoff}', 1, 0)" for cutoff in cutoffs
    )
    batches = mart.read(AUDIT).where(SUCCESS_FILTER)
    batches = batches.selectExpr("batch_id", f"1 + {cutoffs_passed} AS batch_no")
    facts, curation_records = (
        mart.read(table.only("revision", "batch_id")).withColumn(
            "stored_in", F.lit(label)
        )
        for table, label in ((FACTS, "fact"), (CURATION, "curation"))
    )
    records = lookup(
        facts.unionByName(curation_records), batches, "batch_id", spread_by="aid_id"
    )
    return records.selectExpr("aid_id", "revision", "stored_in", "batch_no")


def publish_atomic(
    spark: SparkSession,
    mart: str,
    target: str | None = None,
    cutoff: date = date(2023, 1, 1),
) -> DataFrame:
    """Publish the facts before `cutoff`, then the full mart, failing once after the dimensions.

    Returns each table's row count and maximum key as seen by a reader at each stage.
    """
    source_mart = open_store(spark, mart)
    location = target_location(spark, target)
    target_mart = open_store(spark, location)

    def publish(
        facts: DataFrame, people: DataFrame, places: DataFrame, fail: bool = False
    ) -> None:
        with target_mart.transaction() as transaction:
            run_concurrently(
                spark,
                lambda: transaction.overwrite(PEOPLE, people),
                lambda: transaction.overwrite(PLACES, places),
            )
            if fail:
                raise TransientError("drill: connection to the mart lost")
            transaction.overwrite(FACTS, facts)

    def capture_snapshot(stage: str) -> list[DataFrame]:
        reader = open_store(spark, location)
        return [
            reader.read(table.only()).selectExpr(
                f"'{stage}' AS stage",
                f"'{table.name}' AS table_name",
                "count(*) AS row_count",
                f"max({table.key[0]}) AS max_key",
            )
            for table in (FACTS, PEOPLE, PLACES)
        ]

    facts, people, places = (
        source_mart.read(table) for table in (FACTS, PEOPLE, PLACES)
    )
    initial_facts = facts.where(f"granted_on < DATE '{cutoff}'")
    snapshots = capture_snapshot("empty")
    publish(
        initial_facts,
        people.join(initial_facts.select("person_sk").distinct(), "person_sk", "semi"),
        places.join(initial_facts.select("place_sk").distinct(), "place_sk", "semi"),
    )
    snapshots += capture_snapshot("first")
    with suppress(TransientError):
        publish(facts, people, places, fail=True)
    snapshots += capture_snapshot("failed")
    publish(facts, people, places)
    snapshots += capture_snapshot("second")
    return reduce(DataFrame.unionByName, snapshots)
