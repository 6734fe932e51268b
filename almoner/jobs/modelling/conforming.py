"""Transform source rows into conformed dimensions and facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.dates import date_key
from almoner.functions.numbers import decimal_sum
from almoner.functions.text import clean_text, document_key
from almoner.operators.dimensions import build_calendar, conform_members
from almoner.operators.joins import lookup
from almoner.operators.keys import UNKNOWN_MEMBER, assign_consecutive_keys, resolve_keys
from almoner.operators.skew import HotKeys
from almoner.operators.versions import get_latest_records, deduplicate_by_key
from almoner.plans.extract import extract
from almoner.plans.policy import DEFAULT_POLICY, Policy
from almoner.plans.registry import Registry, read_current_beneficiaries
from almoner.plans.transform import ACCEPTED_FILTER, transform
from almoner.sources import open_store
from almoner.tables import AID_RECORDS, BENEFICIARIES, FACTS, PEOPLE, PLACES, TOWN_ROLLS


def conform_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest person record per identity document across the registry and town rolls."""
    source_store = open_store(spark, source)
    beneficiaries = read_current_beneficiaries(
        source_store, "document_no", "full_name", "updated_at"
    )
    town_rolls = source_store.read(
        TOWN_ROLLS.only("document_no", "full_name", "listed_at")
    )

    def build_candidates(
        df: DataFrame, id_column: str, timestamp_column: str
    ) -> DataFrame:
        return df.withColumn("document_key", document_key("document_no")).selectExpr(
            "document_key",
            f"{timestamp_column} AS changed_at",
            f"{id_column} AS origin_id",
            "full_name",
        )

    candidates_by_origin = {
        "registry": build_candidates(beneficiaries, "beneficiary_id", "updated_at"),
        "town": build_candidates(
            deduplicate_by_key(town_rolls, TOWN_ROLLS.key), "entry_id", "listed_at"
        ),
    }
    members = conform_members(candidates_by_origin, "document_key", "changed_at")
    return members.withColumn("full_name", clean_text("full_name")).drop("changed_at")


def conform_fact(
    spark: SparkSession, source: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate accepted records into facts by month, beneficiary, aid type and locality."""
    source_store = open_store(spark, source)
    accepted = transform(
        extract(source_store), Registry(source_store, policy), by_id=False
    ).where(ACCEPTED_FILTER)
    month = F.expr("trunc(granted_on, 'month') AS grant_month")
    return accepted.groupBy(month, "beneficiary_id", "aid_type", "locality_id").agg(
        F.expr("count(*) AS grants"), decimal_sum("exact_amount").alias("total_amount")
    )


def build_date_dimension(
    spark: SparkSession, source: str, mart: str | None = None
) -> DataFrame:
    """Build a contiguous date dimension covering every grant date in the source and the mart."""
    records = open_store(spark, source).read(AID_RECORDS.only("granted_on"))
    facts = open_store(spark, mart or source).read(FACTS.only("granted_on"))
    return build_calendar(
        records.select("granted_on").union(facts.select("granted_on")), "granted_on"
    )


def assign_surrogate_keys(
    spark: SparkSession, source: str, mart: str | None = None
) -> DataFrame:
    """Assign consecutive, deterministic keys to beneficiaries missing from the person dimension."""
    beneficiaries = open_store(spark, source).read(BENEFICIARIES.only())
    people = open_store(spark, mart or source).read(PEOPLE.only("beneficiary_id"))
    return assign_consecutive_keys(beneficiaries, people, "beneficiary_id", "person_sk")


def resolve_surrogate_keys(
    spark: SparkSession, source: str, mart: str | None = None
) -> DataFrame:
    """Look up each current record's person, place and date keys, using -1 for unknown members."""
    source_store = open_store(spark, source)
    mart_store = open_store(spark, mart or source)
    revisions = source_store.read(AID_RECORDS.only("beneficiary_id", "granted_on"))
    current_localities = read_current_beneficiaries(source_store, "locality_id").drop(
        "revision"
    )
    person_hot_keys = HotKeys(revisions, "beneficiary_id")
    place_hot_keys = HotKeys(current_localities, "locality_id")
    records = get_latest_records(revisions, "aid_id")
    records = lookup(
        records,
        current_localities,
        "beneficiary_id",
        spread_by="aid_id",
        hot=person_hot_keys,
    )
    for table, natural_key, hot_keys in (
        (PEOPLE, "beneficiary_id", person_hot_keys),
        (PLACES, "locality_id", place_hot_keys),
    ):
        members = mart_store.read(table.only(natural_key))
        records = resolve_keys(
            records, members, natural_key, *table.key, spread_by="aid_id", hot=hot_keys
        )
    date_sk = F.coalesce(date_key("granted_on"), F.lit(UNKNOWN_MEMBER))
    return records.select("aid_id", "person_sk", "place_sk", date_sk.alias("date_sk"))
