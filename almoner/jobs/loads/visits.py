"""Load home visits into a second fact table that shares the aid facts' dimensions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from almoner.concurrency import run_concurrently
from almoner.jobs.targets import copy_mart
from almoner.operators.cleaning import add_batch_id
from almoner.operators.merge import compute_changes
from almoner.operators.rules import get_first_failed_rule
from almoner.operators.skew import HotKeys
from almoner.plans.audit import AuditRecord, audited, read_load_state
from almoner.plans.policy import DEFAULT_POLICY, Policy
from almoner.plans.registry import Registry, read_applied_fixes
from almoner.plans.star import PERSON_DIMENSION, PLACE_DIMENSION, with_surrogate_keys
from almoner.plans.transform import (
    ACCEPTED_FILTER,
    CURATION_FILTER,
    LOCATION_RULES,
    enrich_with_location,
    build_person_members,
    build_place_members,
)
from almoner.schema import Table
from almoner.scratch import materialize_with_metrics, scratch_scope
from almoner.sources import Store, open_store
from almoner.tables import HOME_VISITS, VISIT_CURATION, VISIT_FACTS


def visit_fact_load(
    spark: SparkSession,
    source: str,
    mart: str | None = None,
    target: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Load home visits into a copy of the mart and return them with dimension natural keys."""
    mart_copy = copy_mart(spark, mart or source, target)
    load_visits(open_store(spark, source), mart_copy, policy)
    visits = stored_visits = mart_copy.read(VISIT_FACTS.without("batch_id"))
    for dimension in (PERSON_DIMENSION, PLACE_DIMENSION):
        hot_keys = HotKeys(stored_visits, dimension.surrogate_key)
        visits = dimension.describe(
            mart_copy, visits, dimension.natural_key, spread_by="visit_id", hot=hot_keys
        )
    return visits.select(
        "visit_id", "beneficiary_id", "locality_id", *stored_visits.columns[1:]
    )


def load_visits(
    source: Store, mart: Store, policy: Policy = DEFAULT_POLICY
) -> AuditRecord:
    """Upsert the province's visits in place, routing those with unresolved locations to curation.

    Missing dimension members are inserted. Existing members, aid facts, the cursor and unchanged
    visits are not modified.
    """
    spark = mart.spark
    run = AuditRecord("load visits")
    with scratch_scope(spark), audited(mart, run) as transaction:
        registry = Registry(source, policy, fixes=read_applied_fixes(mart))
        person_columns = "full_name", "sex", "birth_date"
        enriched = enrich_with_location(
            source.read(HOME_VISITS), registry, person_columns, "visit_id"
        )
        enriched = enriched.withColumn(
            "outcome", get_first_failed_rule(LOCATION_RULES, "accepted")
        )
        visits, counts = materialize_with_metrics(
            add_batch_id(enriched, run.batch_id),
            extracted="count(*)",
            accepted=f"count_if({ACCEPTED_FILTER})",
            curated=f"count_if({CURATION_FILTER})",
            out_of_scope="count_if(NOT in_scope)",
        )
        load_state = read_load_state(mart)
        sk_floors = load_state.person_sk_floor, load_state.place_sk_floor
        required_members = build_person_members(visits), build_place_members(
            visits, registry
        )
        members = run_concurrently(
            spark,
            *(
                partial(
                    dimension.upsert,
                    mart,
                    transaction,
                    incoming,
                    sk_floor,
                    overwrite=False,
                )
                for dimension, incoming, sk_floor in zip(
                    (PERSON_DIMENSION, PLACE_DIMENSION), required_members, sk_floors
                )
            ),
        )

        def upsert(table: Table, df: DataFrame) -> None:
            if changes := compute_changes(mart.read(table), df, visits, "visit_id"):
                transaction.write(table, *changes)

        facts = with_surrogate_keys(
            visits.where(ACCEPTED_FILTER), members, "visit_id", probe=visits
        )
        curation_rows = visits.where(CURATION_FILTER).withColumnRenamed(
            "outcome", "reason"
        )
        run_concurrently(
            spark,
            partial(upsert, VISIT_FACTS, facts.select("*", "dwelling.*")),
            partial(upsert, VISIT_CURATION, curation_rows),
        )
        run.note(**counts, facts_after=load_state.facts)
    return run
