"""Release records from curation once a curator has assigned the beneficiary's locality."""

from pyspark.sql import DataFrame, SparkSession

from almoner.concurrency import run_concurrently
from almoner.functions.parsing import parse_amount
from almoner.jobs.targets import open_target
from almoner.operators.cleaning import add_batch_id
from almoner.operators.joins import lookup
from almoner.operators.merge import compute_changes
from almoner.operators.rules import get_first_failed_rule
from almoner.operators.skew import HotKeys
from almoner.operators.versions import get_first_per_key
from almoner.plans import Coordinator
from almoner.plans.audit import AuditRecord, audited, read_load_state
from almoner.plans.extract import Extent, extract, with_exact_amount
from almoner.plans.load import Loader
from almoner.plans.policy import DEFAULT_POLICY, Policy
from almoner.plans.registry import Registry
from almoner.plans.star import NATURAL_FACT_COLUMNS, read_facts_with_natural_keys
from almoner.plans.transform import build_curation_records, route_records, transform
from almoner.scratch import materialize, scratch_scope
from almoner.sources import Store, Transaction, open_store
from almoner.tables import APPLIED_FIXES, CURATION, GEO_FIXES, RELEASED_RECORDS

_AWAITING_LOCALITY = "reason IN ('missing_locality', 'orphan_locality')"

# A pending record's outcome is the first rule it fails, or "released" if it passes them all.
RELEASE_RULES = {
    "no_fix": "fix_id IS NOT NULL",
    "bad_fix": "in_scope IS NOT NULL",
    "out_of_scope": "in_scope",
    "invalid_amount": "exact_amount IS NOT NULL",
}


def reprocess_curated_records(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Apply curator fixes to the target's curation table and return each record's outcome.

    If the table does not exist, it is first created by routing the source records.
    """
    source_store = open_store(spark, source)
    mart = open_target(spark, target)
    registry = Registry(source_store, policy)
    if not mart.has(CURATION):
        run = AuditRecord("route")
        with audited(mart, run) as transaction:
            routed = add_batch_id(
                route_records(extract(source_store), registry), run.batch_id
            )
            transaction.write(CURATION, build_curation_records(routed))
    outcomes = apply_fixes(mart, source_store.read(GEO_FIXES), registry)
    return outcomes.selectExpr(
        "aid_id", "beneficiary_id", "fix_id", "locality_id", "outcome"
    )


def load_released_records(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Update the target, then load the records released by curator fixes into the fact table.

    Returns the released facts, with the locality assigned by the curators.
    """
    source_store = open_store(spark, source)
    mart = open_target(spark, target)
    Coordinator(source_store, mart, policy).run_batch()
    run = release_and_load(source_store, mart, policy)
    facts = read_facts_with_natural_keys(mart).where(f"batch_id = '{run.batch_id}'")
    return facts.selectExpr(*NATURAL_FACT_COLUMNS)


def apply_fixes(mart: Store, fixes: DataFrame, registry: Registry) -> DataFrame:
    """Revalidate the records awaiting a locality using each beneficiary's latest fix.

    Released and out-of-scope records are removed from curation in the transaction that writes the
    released ones, so none is released twice. `release_and_load` later loads those as facts.
    """
    run = AuditRecord("release")
    pending = mart.read(CURATION).where(_AWAITING_LOCALITY)
    latest_fixes = _get_latest_fixes(mart, fixes)
    enriched = lookup(
        pending.drop("locality_id"), latest_fixes, "beneficiary_id", spread_by="aid_id"
    )
    enriched = lookup(
        enriched,
        registry.localities.select("locality_id", "in_scope"),
        "locality_id",
        spread_by="aid_id",
        hot=HotKeys(fixes, "locality_id"),
    )
    outcomes = materialize(
        add_batch_id(enriched, run.batch_id)
        .withColumn("exact_amount", parse_amount("amount"))
        .withColumn(
            "outcome", get_first_failed_rule(RELEASE_RULES, otherwise="released")
        )
    )
    released = outcomes.where("outcome = 'released'")
    resolved = outcomes.where("outcome IN ('released', 'out_of_scope')")
    with audited(mart, run) as transaction:
        run_concurrently(
            mart.spark,
            lambda: transaction.write(RELEASED_RECORDS, released, replacing=released),
            lambda: transaction.remove(CURATION, resolved),
            lambda: _save_applied_fixes(
                mart, transaction, add_batch_id(latest_fixes, run.batch_id)
            ),
        )
    return outcomes


def release_and_load(
    source: Store, mart: Store, policy: Policy = DEFAULT_POLICY
) -> AuditRecord:
    """Apply curator fixes to the mart in place and load the released records.

    The fixes are committed with the facts and apply to every later load, restatement and
    reconciliation. Records previously released by `apply_fixes` are loaded too.
    """
    run = AuditRecord("load released")
    with scratch_scope(mart.spark), audited(mart, run) as transaction:
        fixes = _get_latest_fixes(mart, source.read(GEO_FIXES))
        _save_applied_fixes(mart, transaction, add_batch_id(fixes, run.batch_id))
        pending = mart.read(CURATION).where(_AWAITING_LOCALITY).drop("reason")
        matched = lookup(pending, fixes, "beneficiary_id", "semi", spread_by="aid_id")
        extent = Extent.stored(
            with_exact_amount(matched.unionByName(mart.read(RELEASED_RECORDS)))
        )
        registry = Registry(source, policy, extent, fixes)
        transformed = add_batch_id(transform(extent.batch, registry), run.batch_id)
        loader = Loader(
            mart, transaction, read_load_state(mart), registry, reread="true"
        )
        run.note(**loader.load(transformed, extent).figures)
        if mart.has(RELEASED_RECORDS):
            transaction.overwrite(RELEASED_RECORDS, RELEASED_RECORDS.empty(mart.spark))
    return run


def _get_latest_fixes(mart: Store, fixes: DataFrame) -> DataFrame:
    """Return the latest fix per beneficiary, including applied fixes deleted from the source."""
    retained_fixes = (
        mart.read(APPLIED_FIXES).drop("batch_id").join(fixes, "fix_id", "anti")
    )
    latest_first = "decided_on DESC NULLS LAST, fix_id DESC"
    return materialize(
        get_first_per_key(
            fixes.unionByName(retained_fixes), ["beneficiary_id"], latest_first
        )
    )


def _save_applied_fixes(
    mart: Store, transaction: Transaction, fixes: DataFrame
) -> None:
    if changes := compute_changes(
        mart.read(APPLIED_FIXES), fixes, fixes, "beneficiary_id"
    ):
        transaction.write(APPLIED_FIXES, *changes)
