"""Propagation of source hard deletes, which cursor-based incremental loads cannot detect."""

from pyspark.sql import DataFrame, SparkSession

from almoner.jobs.targets import copy_mart
from almoner.operators.versions import get_latest_records
from almoner.plans.audit import AuditRecord, audited
from almoner.scratch import materialize_with_metrics
from almoner.sources import Store, open_store
from almoner.tables import AID_DELETIONS, AID_RECORDS, FACTS

_FINDING = """CASE WHEN action = 'DELETE' THEN if(in_source, 'still_in_source', 'deleted')
                   WHEN in_source IS NULL THEN 'archived' END"""


def detect_source_deletes(
    spark: SparkSession, source: str, mart: str | None = None, target: str | None = None
) -> DataFrame:
    """Remove the facts of deleted records from a copy of the mart, keeping archived ones.

    Returns the findings of `retract_deleted`, with ``in_mart`` indicating whether the fact remains.
    """
    mart_copy = copy_mart(spark, mart or source, target)
    findings = retract_deleted(open_store(spark, source), mart_copy)
    remaining_facts = mart_copy.read(FACTS.only()).selectExpr(
        "aid_id", "true AS in_mart"
    )
    return findings.join(remaining_facts, "aid_id", "left").fillna({"in_mart": False})


def retract_deleted(source: Store, mart: Store) -> DataFrame:
    """Apply source deletes in place, and return facts whose record is missing or logged as deleted.

    A fact is ``deleted`` only if its record is both missing and logged as deleted. If only missing,
    it is ``archived``; if only logged, it is ``still_in_source``. Each record's latest log entry is
    chosen by id, since the log timestamps are unreliable. The cursor is not advanced.
    """
    audit_record = AuditRecord("retract deleted")
    with audited(mart, audit_record) as transaction:
        deletion_log = source.read(AID_DELETIONS.without("reason")).where(
            "aid_id IS NOT NULL"
        )
        source_ids = source.read(AID_RECORDS.only()).select("aid_id").distinct()
        joined = (
            mart.read(FACTS.only("revision", "granted_on", "amount"))
            .join(
                get_latest_records(deletion_log, "aid_id", "log_id"), "aid_id", "left"
            )
            .join(
                source_ids.selectExpr("aid_id", "true AS in_source"), "aid_id", "left"
            )
        )
        detail_columns = "log_id", "logged_at", "revision", "granted_on", "amount"
        findings, metrics = materialize_with_metrics(
            joined.selectExpr("aid_id", f"{_FINDING} AS finding", *detail_columns),
            "finding IS NOT NULL",
            facts="count(*)",
            deleted="count_if(finding = 'deleted')",
        )
        if metrics["deleted"]:
            transaction.remove(FACTS, findings.where("finding = 'deleted'"))
        audit_record.note(facts_after=metrics["facts"] - metrics["deleted"])
    return findings
