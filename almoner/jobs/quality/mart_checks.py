"""Mart consistency checks and source-to-mart reconciliation."""

import logging
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.numbers import decimal_sum
from almoner.operators.joins import join_groups, lookup
from almoner.operators.quantiles import exact_quantile
from almoner.operators.skew import HotKeys
from almoner.plans.audit import read_cursor, read_successful_batches
from almoner.plans.extract import CURSOR_COLUMN, extract
from almoner.plans.policy import DEFAULT_POLICY, Policy
from almoner.plans.registry import Registry, read_applied_fixes
from almoner.plans.star import PERSON_DIMENSION, PLACE_DIMENSION
from almoner.plans.transform import ACCEPTED_FILTER, route_records
from almoner.scratch import materialize_with_metrics
from almoner.sources import Span, Store, open_store
from almoner.tables import FACTS

logger = logging.getLogger(__name__)

# Maps each check name to the SQL predicate that matches violating facts.
FACT_VIOLATIONS = {
    "dangling_person": "has_person_sk IS NULL",
    "dangling_place": "has_place_sk IS NULL",
    "bad_amount": "amount IS NULL OR amount < 0",
    "bad_index": "vulnerability NOT BETWEEN 0 AND 1",
    "outside_province": "locality_id IS NOT NULL AND in_scope IS NOT TRUE",
    "unlogged_batch": "is_logged IS NULL",
}
_FINDING = f"""CASE WHEN NOT {ACCEPTED_FILTER} THEN if(mart_revision IS NULL, NULL, 'unexpected')
                    WHEN mart_revision IS NULL THEN 'missing'
                    WHEN mart_revision <> revision THEN 'revision_differs'
                    WHEN NOT mart_amount <=> exact_amount THEN 'amount_differs' END"""
_RECONCILIATION_METRICS = {
    "source_records": "count_if(is_accepted)",
    "source_total": "sum(if(is_accepted, CAST(source_amount AS DECIMAL(38,4)), 0))",
    "mart_facts": "count(mart_revision)",
    "mart_total": "sum(coalesce(CAST(mart_amount AS DECIMAL(38,4)), 0))",
}
_MEDIAN = Fraction(1, 2)


def check_mart_consistency(
    spark: SparkSession,
    source: str,
    mart: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the count and amount for each of `FACT_VIOLATIONS`, plus duplicate member counts."""
    mart_store = open_store(spark, mart or source)
    localities = Registry(open_store(spark, source), policy).localities.select(
        "locality_id", "in_scope"
    )
    successful_batches = read_successful_batches(mart_store).selectExpr(
        "batch_id", "true AS is_logged"
    )
    facts = stored_facts = mart_store.read(FACTS)
    for dimension in (PERSON_DIMENSION, PLACE_DIMENSION):
        join_key = dimension.surrogate_key
        projection = dimension.table.only(dimension.natural_key)
        members = mart_store.read(projection).selectExpr("*", f"true AS has_{join_key}")
        facts = lookup(
            facts,
            members,
            join_key,
            spread_by="aid_id",
            hot=HotKeys(stored_facts, join_key),
        )
    facts = lookup(facts, localities, "locality_id", spread_by="aid_id")
    facts = lookup(
        facts,
        successful_batches,
        "batch_id",
        spread_by="aid_id",
        hot=HotKeys(stored_facts, "batch_id"),
    )

    check_exprs = (
        F.struct(
            F.expr(f"'{name}' AS check_name"),
            F.expr(f"count_if({predicate}) AS violations"),
            decimal_sum(f"if({predicate}, amount, NULL)").alias("amount_affected"),
        )
        for name, predicate in FACT_VIOLATIONS.items()
    )
    duplicate_counts = (
        mart_store.read(dimension.table.only(dimension.natural_key))
        .dropna()
        .selectExpr(
            f"'{name}'", f"count(*) - count(DISTINCT {dimension.natural_key})", "NULL"
        )
        for name, dimension in (
            ("repeated_people", PERSON_DIMENSION),
            ("repeated_places", PLACE_DIMENSION),
        )
    )
    return reduce(
        DataFrame.union, duplicate_counts, facts.select(F.inline(F.array(*check_exprs)))
    )


def reconcile_source_and_mart(
    spark: SparkSession,
    source: str,
    mart: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return records that differ between the source and the mart as of the last successful load.

    Logs row counts and exact totals for both sides; see `reconciliation_totals` for a breakdown.
    """
    comparison = _compare(spark, source, mart, policy)
    mismatches, totals = materialize_with_metrics(
        comparison, "finding IS NOT NULL", **_RECONCILIATION_METRICS
    )
    logger.info("compared the source with the mart: %s", totals)
    return mismatches.drop("is_accepted")


def reconciliation_totals(
    spark: SparkSession,
    source: str,
    mart: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return source and mart row counts and exact totals by finding, to explain discrepancies."""
    comparison = _compare(spark, source, mart, policy).fillna({"finding": "agrees"})
    total_exprs = (
        F.expr(f"{expr} AS {name}") for name, expr in _RECONCILIATION_METRICS.items()
    )
    return comparison.groupBy("finding").agg(*total_exprs)


def _compare(
    spark: SparkSession, source: str, mart: str | None, policy: Policy
) -> DataFrame:
    return compare_with_source(
        open_store(spark, source), open_store(spark, mart or source), policy
    )


def compare_with_source(
    source: Store, mart: Store, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Join records up to the mart's cursor to their facts; ``finding`` is null if they agree."""
    registry = Registry(source, policy, fixes=read_applied_fixes(mart))
    cursor = read_cursor(mart)
    extracted = extract(source, Span(CURSOR_COLUMN, until=cursor, nulls=True))
    if cursor is None:
        extracted = extracted.where(f"{CURSOR_COLUMN} IS NULL")
    facts = mart.read(FACTS.only("revision", "amount"))
    facts = facts.toDF("aid_id", "mart_revision", "mart_amount")
    comparison = route_records(extracted, registry).join(facts, "aid_id", "left")
    return comparison.selectExpr(
        "aid_id",
        f"{_FINDING} AS finding",
        "revision AS source_revision",
        "mart_revision",
        "exact_amount AS source_amount",
        "mart_amount",
        f"{ACCEPTED_FILTER} AS is_accepted",
    )


def amount_outliers(spark: SparkSession, mart: str, deviations: int = 10) -> DataFrame:
    """Detect amount outliers per aid type and year using the median absolute deviation (MAD).

    Returns facts more than `deviations` MADs from their group's median. Medians are exact and,
    unlike means, robust to the outliers being detected.
    """
    group_keys = ["aid_type", "grant_year"]
    facts = open_store(spark, mart).read(FACTS.only("aid_type", "granted_on", "amount"))
    facts = facts.where("amount IS NOT NULL AND granted_on IS NOT NULL").selectExpr(
        "aid_id", "aid_type", "year(granted_on) AS grant_year", "amount"
    )
    medians = exact_quantile(facts, group_keys, "amount", _MEDIAN, "median_amount")
    facts = join_groups(facts, medians, group_keys)
    abs_deviation = "abs(amount - median_amount)"
    median_deviations = exact_quantile(
        facts, group_keys, abs_deviation, _MEDIAN, "median_deviation"
    )
    facts = join_groups(
        facts, median_deviations.where("median_deviation > 0"), group_keys
    )
    return facts.where(f"{abs_deviation} > {deviations} * median_deviation")
