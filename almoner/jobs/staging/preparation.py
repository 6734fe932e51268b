"""Jobs that cast, clean, standardize, filter and validate source rows for the mart."""

from pyspark.sql import DataFrame, SparkSession

from almoner.functions.numbers import min_max_scale
from almoner.functions.parsing import parse_amount, parse_count, parse_date, parse_money
from almoner.functions.text import NULL_MARKERS
from almoner.operators.cleaning import clean_columns, convert_columns
from almoner.operators.rules import get_failed_rules
from almoner.operators.versions import deduplicate_by_key
from almoner.plans.extract import extract
from almoner.plans.policy import DEFAULT_POLICY, Policy
from almoner.plans.registry import (
    Registry,
    read_current_beneficiaries,
    with_standard_codes,
)
from almoner.plans.transform import route_records
from almoner.scratch import materialize_with_metrics
from almoner.sources import open_store
from almoner.tables import AID_RECORDS, BENEFICIARIES, TOWN_ROLLS

ROLL_PARSERS = {"born": parse_date, "members": parse_count, "income": parse_money}

# Maps each anomaly name to the condition that a valid record must satisfy.
ANOMALY_RULES = {
    "no_beneficiary": "beneficiary_id IS NOT NULL",
    "bad_amount": "amount IS NOT NULL",
    "bad_date": "granted_on BETWEEN DATE '2000-01-01' AND to_date(arrived_at)",
    "bad_cursor": "updated_at <= arrived_at",
}


def map_types(spark: SparkSession, source: str) -> DataFrame:
    """Parse the dates, counts and amounts in the town rolls; ``cast_errors`` lists any failures."""
    df = open_store(spark, source).read(TOWN_ROLLS.only(*ROLL_PARSERS))
    return convert_columns(deduplicate_by_key(df, TOWN_ROLLS.key), ROLL_PARSERS)


def clean_records(spark: SparkSession, source: str) -> DataFrame:
    """Normalize whitespace and convert null markers to null in each registry revision's text."""
    df = open_store(spark, source).read(
        BENEFICIARIES.only("document_no", "full_name", "address")
    )
    text_cols = ["document_no", "full_name", "street", "place"]
    df = df.selectExpr("*", "address.*").selectExpr(*BENEFICIARIES.key, *text_cols)
    return clean_columns(
        deduplicate_by_key(df, BENEFICIARIES.key), text_cols, NULL_MARKERS
    )


def homologate_values(spark: SparkSession, source: str) -> DataFrame:
    """Map each revision to a standard aid type and channel, ``UNKNOWN`` if not in the crosswalk."""
    store = open_store(spark, source)
    df = store.read(AID_RECORDS.only("aid_label", "channel"))
    revisions_df = with_standard_codes(
        deduplicate_by_key(df, AID_RECORDS.key), store, df
    )
    return revisions_df.selectExpr(*AID_RECORDS.key, "aid_type", "channel")


def filter_geo_scope(
    spark: SparkSession, source: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the current records of known residents of the province, with their locality."""
    store = open_store(spark, source)
    in_scope_df = route_records(extract(store), Registry(store, policy)).where(
        "in_scope"
    )
    return in_scope_df.selectExpr(
        "aid_id", "beneficiary_id", "locality_id", "locality", "department"
    )


def flag_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Flag each revision with the names of the `ANOMALY_RULES` it violates."""
    table = AID_RECORDS.only(
        "beneficiary_id", "amount", "granted_on", "updated_at", "arrived_at"
    )
    revisions_df = deduplicate_by_key(open_store(spark, source).read(table), table.key)
    flagged_df = revisions_df.withColumn("amount", parse_amount("amount"))
    flagged_df = flagged_df.withColumn("broken", get_failed_rules(ANOMALY_RULES))
    return flagged_df.selectExpr(
        *table.key, "broken", "size(broken) > 0 AS is_anomalous"
    )


def normalize_index(
    spark: SparkSession, source: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Scale each beneficiary's score to [0, 1] using both the fixed and the observed range."""
    scores_df = read_current_beneficiaries(open_store(spark, source), "raw_score").drop(
        "revision"
    )
    scores_df, metrics = materialize_with_metrics(
        scores_df, low="min(raw_score)", high="max(raw_score)"
    )
    relative_score = min_max_scale(
        "raw_score", metrics["low"] or 0, metrics["high"] or 0
    )
    return scores_df.withColumns(
        {
            "vulnerability": policy.vulnerability(),
            "relative_vulnerability": relative_score,
        }
    )
