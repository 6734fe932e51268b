"""Upsert source data into individual tables in a copy of the mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.concurrency import run_concurrently
from almoner.functions.numbers import decimal_sum
from almoner.functions.parsing import parse_amount
from almoner.jobs.targets import copy_mart
from almoner.operators.cleaning import UNKNOWN, add_batch_id
from almoner.operators.joins import join_groups, lookup
from almoner.operators.keys import build_key_map
from almoner.operators.merge import Changes, detect_fact_changes
from almoner.operators.skew import HotKeys
from almoner.operators.versions import get_first_per_key, get_latest_records
from almoner.plans.audit import AuditRecord, audited
from almoner.plans.registry import PERSON_ATTRIBUTES, read_current_beneficiaries
from almoner.plans.star import (
    PERSON_DIMENSION,
    PLACE_DIMENSION,
    UnknownMember,
    write_facts,
)
from almoner.schema import Table
from almoner.scratch import materialize
from almoner.sources import Store, open_store
from almoner.tables import AID_RECORDS, DATE, FACTS, LONG, PEOPLE, PLACES, TOTAL

MONTHLY_SUMMARY = Table(
    "monthly_summary",
    {"grant_month": DATE, "place_sk": LONG, "facts": LONG, "total_amount": TOTAL},
    key=("grant_month", "place_sk"),
    optional=True,
)


def upsert_dimension(
    spark: SparkSession,
    source: str,
    mart: str | None = None,
    target: str | None = None,
    batch_id: str = "merge-1",
) -> DataFrame:
    """Upsert the full registry into the person dimension without cleaning its values.

    Returns the dimension with each row's merge action.
    """
    mart_copy = copy_mart(spark, mart or source, target)
    beneficiaries = read_current_beneficiaries(
        open_store(spark, source), *PERSON_ATTRIBUTES
    )
    with audited(mart_copy, AuditRecord("merge people", batch_id)) as transaction:
        merged = PERSON_DIMENSION.upsert(
            mart_copy, transaction, add_batch_id(beneficiaries, batch_id)
        ).rows
    actions = merged.where("action <> 'unchanged'").select("person_sk", "action")
    people = mart_copy.read(PEOPLE).join(actions, "person_sk", "left")
    return people.fillna({"action": "unchanged"}).selectExpr(
        "beneficiary_id",
        "if(action = 'inserted', NULL, person_sk) AS old_sk",
        "person_sk",
        *PERSON_ATTRIBUTES,
        "batch_id",
        "action",
    )


def upsert_fact(
    spark: SparkSession,
    source: str,
    mart: str | None = None,
    target: str | None = None,
    batch_id: str = "merge-1",
) -> DataFrame:
    """Upsert each record's revision, date and amount, and return the facts with their merge action.

    Stale revisions are ignored, and a revision with an invalid amount deletes the fact. Other
    columns of existing facts are preserved. New facts get an unknown aid type and the surrogate
    keys of the beneficiary's dimension member and its locality, defaulting to the unknown members.
    """
    mart_copy = copy_mart(spark, mart or source, target)
    changes, unknown_person, unknown_place = run_concurrently(
        spark,
        lambda: materialize(_find_corrections(open_store(spark, source), mart_copy)),
        lambda: PERSON_DIMENSION.unknown_member(mart_copy),
        lambda: PLACE_DIMENSION.unknown_member(mart_copy),
    )
    with audited(mart_copy, AuditRecord("merge facts", batch_id)) as transaction:
        for dimension, unknown_member in (
            (PERSON_DIMENSION, unknown_person),
            (PLACE_DIMENSION, unknown_place),
        ):
            if not unknown_member.is_stored:
                transaction.log(
                    dimension.table, {dimension.surrogate_key: unknown_member.key}
                )
        corrections = _build_correction_changes(changes, batch_id)
        new_facts = add_batch_id(
            _build_new_facts(mart_copy, changes, unknown_person, unknown_place),
            batch_id,
        )
        facts = corrections.rows.unionByName(new_facts, allowMissingColumns=True)
        write_facts(mart_copy, transaction, corrections._replace(rows=facts))
    facts = mart_copy.read(FACTS.only("revision", "granted_on", "amount", "batch_id"))
    facts = facts.join(changes.select("aid_id", "action"), "aid_id", "left")
    return facts.fillna({"action": "unchanged"})


def refresh_monthly_summary(
    spark: SparkSession, source: str, mart: str | None = None, target: str | None = None
) -> DataFrame:
    """Aggregate facts by month and place, apply corrections, and return the summary with deltas."""
    mart_copy = copy_mart(spark, mart or source, target)
    store_monthly_summary(mart_copy)
    previous_summary = mart_copy.read(MONTHLY_SUMMARY).toDF(
        *MONTHLY_SUMMARY.key, "facts_before", "amount_before"
    )
    correct_facts_and_summary(open_store(spark, source), mart_copy)
    return join_groups(
        mart_copy.read(MONTHLY_SUMMARY), previous_summary, MONTHLY_SUMMARY.key, "left"
    ).selectExpr(
        *MONTHLY_SUMMARY.columns,
        "facts - coalesce(facts_before, 0) AS facts_change",
        "total_amount - coalesce(amount_before, 0) AS amount_change",
    )


def store_monthly_summary(mart: Store) -> None:
    """Rebuild the monthly summary from the full fact table."""
    entries = mart.read(FACTS).selectExpr(
        "granted_on", "place_sk", "1L AS facts", "amount"
    )
    with audited(mart, AuditRecord("summarise")) as transaction:
        transaction.overwrite(MONTHLY_SUMMARY, _summarise(entries))


def correct_facts_and_summary(source: Store, mart: Store) -> None:
    """Correct existing facts and incrementally update the stored summary with the deltas.

    Both tables are committed in one transaction, so a rerun finds nothing left to correct.
    """
    changes = materialize(_find_corrections(source, mart).where("old IS NOT NULL"))
    retractions = changes.selectExpr(
        "old.granted_on", "old.place_sk", "-1L", "-old.amount"
    )
    additions = changes.where("action = 'updated'")
    additions = additions.selectExpr("granted_on", "old.place_sk", "1L", "amount")
    stored_summary = mart.read(MONTHLY_SUMMARY).toDF(
        "granted_on", "place_sk", "facts", "amount"
    )
    summary = _summarise(stored_summary.union(retractions).union(additions))
    run = AuditRecord("correct facts")
    with audited(mart, run) as transaction:
        run_concurrently(
            mart.spark,
            lambda: write_facts(
                mart, transaction, _build_correction_changes(changes, run.batch_id)
            ),
            lambda: transaction.overwrite(MONTHLY_SUMMARY, summary),
        )


def _find_corrections(source: Store, mart: Store) -> DataFrame:
    projection = AID_RECORDS.only("beneficiary_id", "granted_on", "amount")
    records = get_latest_records(source.read(projection), "aid_id").withColumn(
        "amount", parse_amount("amount")
    )
    return detect_fact_changes(
        mart.read(FACTS), records, "aid_id", "revision", "amount IS NOT NULL"
    )


def _build_correction_changes(changes: DataFrame, batch_id: str) -> Changes:
    updates = add_batch_id(changes.where("action = 'updated'"), batch_id)
    columns = (
        name if name in updates.columns else f"old.{name}" for name in FACTS.columns
    )
    return Changes(updates.selectExpr(*columns), changes.where("action <> 'inserted'"))


def _build_new_facts(
    mart: Store,
    changes: DataFrame,
    unknown_person: UnknownMember,
    unknown_place: UnknownMember,
) -> DataFrame:
    members = mart.read(PEOPLE.only("beneficiary_id", "locality_id"))
    members = get_first_per_key(members, ["beneficiary_id"], "person_sk")
    place_keys = build_key_map(
        mart.read(PLACES.only("locality_id")), "locality_id", "place_sk"
    )
    inserts = changes.where("action = 'inserted'")
    inserts = lookup(inserts, members, "beneficiary_id", spread_by="aid_id")
    hot_keys = HotKeys(members, "locality_id")
    return lookup(
        inserts, place_keys, "locality_id", spread_by="aid_id", hot=hot_keys
    ).selectExpr(
        "aid_id",
        "revision",
        f"coalesce(person_sk, {unknown_person.key}L) AS person_sk",
        f"coalesce(place_sk, {unknown_place.key}L) AS place_sk",
        "granted_on",
        f"'{UNKNOWN}' AS aid_type",
        "amount",
    )


def _summarise(entries: DataFrame) -> DataFrame:
    return entries.groupBy(
        F.expr("trunc(granted_on, 'month') AS grant_month"), "place_sk"
    ).agg(F.expr("sum(facts) AS facts"), decimal_sum("amount").alias("total_amount"))
