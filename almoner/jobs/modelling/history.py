"""SCD Type 2 history and point-in-time lookups of beneficiary attributes."""

from pyspark.sql import DataFrame, SparkSession

from almoner.operators.joins import join_as_of
from almoner.operators.skew import HotKeys
from almoner.operators.versions import get_latest_records, build_scd2_history
from almoner.plans.policy import DEFAULT_POLICY, Policy
from almoner.sources import open_store
from almoner.tables import AID_RECORDS, BENEFICIARIES

TRACKED_COLUMNS = ("locality_id", "raw_score")


def beneficiary_history(spark: SparkSession, source: str) -> DataFrame:
    """Build the SCD Type 2 history of each beneficiary's locality and score."""
    revisions = open_store(spark, source).read(
        BENEFICIARIES.only(*TRACKED_COLUMNS, "updated_at")
    )
    history = build_scd2_history(
        revisions, "beneficiary_id", TRACKED_COLUMNS, "updated_at"
    )
    return history.withColumnRenamed("revision", "first_revision")


def facts_as_of_grant(
    spark: SparkSession, source: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Join current records to the beneficiary's locality and vulnerability as of the grant date."""
    source_store = open_store(spark, source)
    aid_revisions = source_store.read(AID_RECORDS.only("beneficiary_id", "granted_on"))
    beneficiary_revisions = source_store.read(
        BENEFICIARIES.only(*TRACKED_COLUMNS, "updated_at")
    ).selectExpr(
        "beneficiary_id",
        "revision AS beneficiary_revision",
        "to_date(updated_at) AS changed_on",
        *TRACKED_COLUMNS,
    )
    grants = join_as_of(
        get_latest_records(aid_revisions, "aid_id").drop("revision"),
        beneficiary_revisions,
        "beneficiary_id",
        at="granted_on",
        since="changed_on",
        version="beneficiary_revision",
        spread_by="aid_id",
        hot=HotKeys(aid_revisions, "beneficiary_id"),
    )
    return grants.withColumn("vulnerability", policy.vulnerability()).drop("raw_score")
