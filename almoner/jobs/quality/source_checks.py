"""Data quality checks to run on the source before a load."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.parsing import parse_amount
from almoner.operators.joins import orphans
from almoner.operators.ordering import with_previous
from almoner.operators.profiling import frequent_values, profile
from almoner.operators.rules import count_violations
from almoner.operators.skew import HotKeys
from almoner.operators.versions import get_latest_records
from almoner.plans.extract import with_exact_amount
from almoner.sources import open_store
from almoner.tables import AID_RECORDS, BENEFICIARIES, HOME_VISITS, LOCALITIES

RECORD_RULES = {
    "beneficiary_filled": "beneficiary_id IS NOT NULL",
    "amount_format": "amount IS NULL OR exact_amount IS NOT NULL",
    "date_range": "(granted_on BETWEEN DATE '2000-01-01' AND DATE '2025-12-31') IS NOT FALSE",
}
BENEFICIARY_RULES = {
    "locality_filled": "locality_id IS NOT NULL",
    "sex_domain": "sex IS NULL OR sex IN ('F', 'M', 'X')",
    "score_range": "raw_score IS NULL OR raw_score BETWEEN 0 AND 200",
}


def validate_contract(spark: SparkSession, source: str) -> DataFrame:
    """Count violations per data quality rule.

    Raises `SchemaError` before any rule is evaluated if a column is missing or has the wrong type.
    """
    store = open_store(spark, source)
    checks = (
        (AID_RECORDS, with_exact_amount(store.read(AID_RECORDS)), RECORD_RULES),
        (BENEFICIARIES, store.read(BENEFICIARIES), BENEFICIARY_RULES),
    )
    reports = (
        count_violations(df, rules, {"key_unique": table.key}).selectExpr(
            f"'{table.name}' AS table_name", "*"
        )
        for table, df, rules in checks
    )
    return reduce(DataFrame.unionByName, reports)


def find_orphans(spark: SparkSession, source: str) -> DataFrame:
    """Find current aid records, visits and beneficiaries with a null or unmatched foreign key."""
    store, reports = open_store(spark, source), []
    for child, parent in (
        (AID_RECORDS, BENEFICIARIES),
        (HOME_VISITS, BENEFICIARIES),
        (BENEFICIARIES, LOCALITIES),
    ):
        child_key = child.key[0]
        parent_key = parent.key[0]
        child_df = store.read(child.only(parent_key))
        orphans_df = orphans(
            (
                get_latest_records(child_df, child_key)
                if "revision" in child.key
                else child_df
            ),
            store.read(parent.only()),
            parent_key,
            spread_by=child_key,
            hot=HotKeys(child_df, parent_key),
        )
        reports.append(
            orphans_df.selectExpr(
                f"'{child.name}' AS child_table",
                f"{child_key} AS child_id",
                f"{parent_key} AS parent_id",
                f"if({parent_key} IS NULL, 'null_reference', 'no_parent') AS reason",
            )
        )
    return reduce(DataFrame.unionByName, reports)


def double_entered_grants(
    spark: SparkSession, source: str, within_days: int = 3
) -> DataFrame:
    """Find grants made within `within_days` of another with the same beneficiary and amount.

    These suspected duplicates have different ids, so an upsert would not deduplicate them.
    """
    table = AID_RECORDS.only("beneficiary_id", "amount", "granted_on")
    df = (
        open_store(spark, source)
        .read(table)
        .withColumn("amount", parse_amount("amount"))
    )
    grants_df = (
        get_latest_records(df, "aid_id").drop("revision").dropna().where("amount > 0")
    )
    paired_df = with_previous(
        grants_df,
        group_by=["beneficiary_id", "amount"],
        order_by=["granted_on", "aid_id"],
        probe=df,
    )
    return paired_df.selectExpr(
        "aid_id",
        "previous.aid_id AS previous_aid_id",
        "beneficiary_id",
        "amount",
        "granted_on",
        "datediff(granted_on, previous.granted_on) AS days_apart",
    ).where(F.col("days_apart") <= within_days)


def profile_source(spark: SparkSession, source: str) -> DataFrame:
    """Profile nulls, cardinality, skew and text length for every column of the aid records."""
    return profile(open_store(spark, source).read(AID_RECORDS))


def approx_frequent_values(
    spark: SparkSession, source: str, share: float = 0.0015
) -> DataFrame:
    """Estimate which beneficiaries, labels and amounts occur in at least `share` of all rows."""
    columns = ["beneficiary_id", "aid_label", "amount"]
    df = open_store(spark, source).read(AID_RECORDS.only(*columns))
    return frequent_values(df, columns, share).withColumnRenamed(
        "row_count", "estimated_rows"
    )
