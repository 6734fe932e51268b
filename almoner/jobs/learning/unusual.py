"""Anomaly scoring and ranking for aid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.operators.joins import lookup
from almoner.operators.ordering import with_positions
from almoner.operators.skew import HotKeys
from almoner.operators.surprise import with_anomaly_score
from almoner.plans.extract import extract
from almoner.plans.policy import DEFAULT_POLICY, Policy
from almoner.plans.registry import read_current_beneficiaries, with_standard_codes
from almoner.plans.transform import get_current_records
from almoner.sources import Store, open_store


def _magnitude_band(value: str, base: int) -> str:
    """Build SQL that buckets a number by its signed order of magnitude."""
    return f"signum({value}) * floor(log({base}, 1 + abs({value})))"


_AGE_BAND = "least(greatest(year(granted_on) - year(birth_date), -20), 120) div 20"
_DAYS_TO_ENTRY = "datediff(to_date(coalesce(updated_at, arrived_at)), granted_on)"
_HOURS_LATE = "(arrived_at - updated_at) div INTERVAL 1 HOUR"

# Features to score: each facet's value expression, then the expressions it is conditioned on.
FACETS = {
    "amount": ("floor(log2(1 + exact_amount))", "aid_type"),
    "season": ("month(granted_on)", "aid_type"),
    "channel": ("channel", "aid_type"),
    "entry_delay": (_magnitude_band(_DAYS_TO_ENTRY, 8), "revision > 1"),
    "commit_delay": (f"signum({_HOURS_LATE})",),
    "type_for_recipient": ("aid_type", _AGE_BAND, "floor(vulnerability * 3)"),
    "recipient": ("standing",),
    "frequency": ("floor(log(4, grants_received))", "standing"),
}


def score_unusual_records(
    spark: SparkSession, source: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return every current record with its anomaly ``score``, ``rank_no`` and main reason.

    The score sums the conditional surprisal of each of the `FACETS`, in bits above the expected
    value, and the highest score ranks first. A typical record scores about 0, and one that is
    anomalous in two facets outranks one that is equally anomalous in just one. This catches
    contextual anomalies that fixed rules miss, such as an amount that is unusual for its aid type.
    """
    records = _enrich_records(open_store(spark, source), policy)
    output_columns = [
        "aid_id",
        "beneficiary_id",
        "aid_type",
        "exact_amount AS amount",
        "granted_on",
    ]
    scored = with_anomaly_score(records, FACETS, keep=output_columns)
    ranked = with_positions(scored, [F.desc("score"), "aid_id"])
    return ranked.withColumnRenamed("position", "rank_no").drop("group_size")


def _enrich_records(source: Store, policy: Policy) -> DataFrame:
    extracted = extract(source)
    current = get_current_records(extracted)
    records = with_standard_codes(current, source, extracted)
    grant_counts = current.groupBy("beneficiary_id").agg(
        F.expr("count(*) AS grants_received")
    )
    people = read_current_beneficiaries(
        source, "birth_date", "raw_score", "merged_into"
    ).select(
        "beneficiary_id",
        "birth_date",
        policy.vulnerability().alias("vulnerability"),
        F.expr("if(merged_into IS NULL, 'active', 'merged') AS standing"),
    )
    recipients = grant_counts.join(people, "beneficiary_id", "left")
    hot_keys = HotKeys(extracted, "beneficiary_id")
    return lookup(
        records, recipients, "beneficiary_id", spread_by="aid_id", hot=hot_keys
    )
