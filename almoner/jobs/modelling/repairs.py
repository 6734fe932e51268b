"""Repair inconsistencies that incremental loads cannot detect.

Each job runs against a copy of the mart and has a companion function that repairs it in place.
"""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.concurrency import run_concurrently
from almoner.functions.numbers import decimal_sum
from almoner.jobs.targets import copy_mart
from almoner.operators.cleaning import add_batch_id
from almoner.operators.joins import lookup
from almoner.operators.keys import build_key_map
from almoner.operators.merge import Changes
from almoner.operators.skew import HotKeys
from almoner.plans.audit import AuditRecord, audited, read_load_state
from almoner.plans.policy import DEFAULT_POLICY, Policy
from almoner.plans.registry import Registry, read_applied_fixes
from almoner.plans.star import PERSON_DIMENSION, PLACE_DIMENSION, Dimension, write_facts
from almoner.schema import Table
from almoner.scratch import materialize, materialize_with_metrics
from almoner.sources import Store, open_store
from almoner.tables import CURATION, FACTS, PEOPLE, VISIT_FACTS, WITHHELD_REVISIONS


class RestatementResult(NamedTuple):
    """A restatement's audit record and the ``action`` applied to each affected fact."""

    run: AuditRecord
    moves: DataFrame


def restate_moved_beneficiaries(
    spark: SparkSession,
    source: str,
    mart: str | None = None,
    target: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Restate facts whose beneficiary changed locality, and return the action applied to each.

    A locality change updates no aid record, so incremental loads never pick it up. The action is
    ``move`` if the new locality is in the province, ``drop`` if it is outside, and ``curate`` if
    it is missing or cannot be resolved.
    """
    mart_copy = copy_mart(spark, mart or source, target)
    return restate_moves(open_store(spark, source), mart_copy, policy).moves


def restate_moves(
    source: Store, mart: Store, policy: Policy = DEFAULT_POLICY
) -> RestatementResult:
    """Apply `restate_moved_beneficiaries` in place, preserving localities set by curator fixes."""
    registry = Registry(source, policy, fixes=read_applied_fixes(mart))
    run = AuditRecord("restate")
    misplaced_facts = add_batch_id(_find_misplaced_facts(mart, registry), run.batch_id)
    count_exprs = {"moves": "count(*)", "leaving": "count_if(action <> 'move')"}
    (moves, counts), load_state = run_concurrently(
        mart.spark,
        lambda: materialize_with_metrics(misplaced_facts, **count_exprs),
        lambda: read_load_state(mart),
    )
    facts_to_update = moves.where("action = 'move'")
    facts_to_remove = moves.where("action <> 'move'")

    def write_places_and_facts() -> None:
        locality_ids = facts_to_update.select("locality_id").distinct()
        places = registry.localities.drop("in_scope").join(
            locality_ids, "locality_id", "semi"
        )
        place_keys = PLACE_DIMENSION.upsert(
            mart, transaction, places, load_state.place_sk_floor
        ).rows
        place_keys = place_keys.select("locality_id", "place_sk")
        facts = lookup(
            facts_to_update.drop("place_sk"),
            place_keys,
            "locality_id",
            spread_by="aid_id",
        )
        write_facts(mart, transaction, Changes(facts, moves))

    curation_rows = _to_curation_rows(moves.where("action = 'curate'"))
    with audited(mart, run) as transaction:
        if counts["moves"]:
            run_concurrently(
                mart.spark,
                write_places_and_facts,
                lambda: transaction.write(
                    CURATION, curation_rows, replacing=curation_rows
                ),
                lambda: transaction.write(WITHHELD_REVISIONS, facts_to_remove),
            )
        run.note(facts_after=load_state.facts - counts["leaving"])
    output_columns = (
        "old_locality_id",
        "locality_id AS new_locality_id",
        "action",
        "amount",
    )
    return RestatementResult(
        run, moves.selectExpr("aid_id", "beneficiary_id", *output_columns)
    )


def _find_misplaced_facts(mart: Store, registry: Registry) -> DataFrame:
    current_localities = registry.people.select("beneficiary_id", "locality_id")
    members = mart.read(PEOPLE.only("beneficiary_id")).join(
        current_localities, "beneficiary_id"
    )
    stored_facts = mart.read(FACTS)
    facts = PLACE_DIMENSION.describe(mart, stored_facts, "locality_id")
    facts = facts.withColumnRenamed("locality_id", "old_locality_id")
    hot_keys = HotKeys(stored_facts, "person_sk")
    facts = lookup(
        facts, members, "person_sk", "inner", spread_by="aid_id", hot=hot_keys
    )
    facts = lookup(
        facts.where("NOT locality_id <=> old_locality_id"),
        registry.localities.select("locality_id", "in_scope"),
        "locality_id",
        spread_by="aid_id",
        hot=HotKeys(current_localities, "locality_id"),
    )
    action_expr = (
        "CASE in_scope WHEN true THEN 'move' WHEN false THEN 'drop' ELSE 'curate' END"
    )
    return facts.selectExpr("*", f"{action_expr} AS action")


def _to_curation_rows(facts: DataFrame) -> DataFrame:
    """Convert facts to curation rows. Facts do not retain the raw source values."""
    available_fields = facts.selectExpr(
        "aid_id",
        "revision",
        "beneficiary_id",
        "aid_type AS aid_label",
        "CAST(amount AS STRING) AS amount",
        "granted_on",
        "locality_id",
        "if(locality_id IS NULL, 'missing_locality', 'orphan_locality') AS reason",
        "batch_id",
    )
    return CURATION.empty(facts.sparkSession).unionByName(
        available_fields, allowMissingColumns=True
    )


def repair_duplicate_members(
    spark: SparkSession, mart: str, target: str | None = None
) -> DataFrame:
    """Deduplicate dimension members, keeping the lowest surrogate key, and remap their facts.

    Returns each retired key with the count and total amount of facts remapped to the surviving key.
    """
    return deduplicate_members(copy_mart(spark, mart, target))


def deduplicate_members(mart: Store) -> DataFrame:
    """Apply `repair_duplicate_members` in place, also remapping visit facts if present."""
    spark = mart.spark
    dimensions = (PERSON_DIMENSION, PLACE_DIMENSION)
    retired_keys = run_concurrently(
        spark,
        *(partial(_find_retired_keys, mart, dimension) for dimension in dimensions),
    )

    def remap_foreign_keys(table: Table) -> Changes:
        facts = affected = mart.read(table)
        for dimension, keys in zip(dimensions, retired_keys):
            key = dimension.surrogate_key
            key_map = keys.selectExpr(key, f"kept_sk AS kept_{key}")
            affected = lookup(
                affected, key_map, key, spread_by=table.key[0], hot=HotKeys(facts, key)
            )
        affected = materialize(
            affected.dropna("all", subset=["kept_person_sk", "kept_place_sk"])
        )
        key_map = {
            key: F.coalesce(f"kept_{key}", key) for key in ("person_sk", "place_sk")
        }
        return Changes(affected.withColumns(key_map), affected)

    changes = remap_foreign_keys(FACTS)
    with audited(mart, AuditRecord("repair members")) as transaction:
        run_concurrently(
            spark,
            partial(write_facts, mart, transaction, changes),
            *(
                partial(transaction.remove, d.table, keys)
                for d, keys in zip(dimensions, retired_keys)
            ),
        )
        if mart.has(VISIT_FACTS):
            transaction.write(VISIT_FACTS, *remap_foreign_keys(VISIT_FACTS))
    affected = changes.outdated
    reports = (
        _summarise_key_remapping(affected, dimension, keys)
        for dimension, keys in zip(dimensions, retired_keys)
    )
    return reduce(DataFrame.unionByName, reports)


def _find_retired_keys(mart: Store, dimension: Dimension) -> DataFrame:
    surrogate_key = dimension.surrogate_key
    natural_key = dimension.natural_key
    members = mart.read(dimension.table.only(natural_key))
    key_map = build_key_map(members, natural_key, surrogate_key).withColumnRenamed(
        surrogate_key, "kept_sk"
    )
    return materialize(
        lookup(members, key_map, natural_key, spread_by=surrogate_key).where(
            f"{surrogate_key} > kept_sk"
        )
    )


def _summarise_key_remapping(
    facts: DataFrame, dimension: Dimension, retired_keys: DataFrame
) -> DataFrame:
    surrogate_key = dimension.surrogate_key
    totals = facts.groupBy(surrogate_key).agg(
        F.expr("count(*) AS facts"), decimal_sum("amount").alias("total")
    )
    return retired_keys.join(totals, surrogate_key, "left").selectExpr(
        f"'{dimension.table.name}' AS table_name",
        f"{surrogate_key} AS retired_sk",
        "kept_sk",
        f"{dimension.natural_key} AS natural_id",
        "coalesce(facts, 0) AS facts_moved",
        "coalesce(total, 0) AS amount_moved",
    )
