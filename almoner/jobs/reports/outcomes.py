"""Household outcomes between consecutive home visits, with the aid received in that interval."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.numbers import decimal_sum
from almoner.operators.joins import join_as_of
from almoner.operators.versions import get_first_per_key
from almoner.plans.star import aggregate_facts_by_member
from almoner.scratch import materialize
from almoner.sources import open_store
from almoner.tables import FACTS, HOME_VISITS


def aid_between_visits(
    spark: SparkSession, source: str, mart: str | None = None
) -> DataFrame:
    """Return the aid received and the change in income and needs between consecutive home visits.

    Each interval includes the earlier visit date and excludes the later one. Same-day visits to a
    household are deduplicated by keeping the highest id. A change in income or needs is null if
    the value is unknown for either visit.
    """
    mart_store = open_store(spark, mart or source)
    visits_df = open_store(spark, source).read(
        HOME_VISITS.without("members", "rooms", "dwelling")
    )
    intervals_df = materialize(_get_visit_intervals(visits_df))
    # Pre-aggregate to limit skew: even a beneficiary with a third of all facts has one row per day.
    daily_df = aggregate_facts_by_member(
        mart_store,
        mart_store.read(FACTS),
        by=["granted_on"],
        person=["beneficiary_id"],
        how="inner",
    )
    interval_totals_df = (
        join_as_of(
            materialize(daily_df),
            intervals_df.select("beneficiary_id", "since", "visited_on", "visit_id"),
            "beneficiary_id",
            at="granted_on",
            since="since",
            version="visited_on",
            spread_by="granted_on",
        )
        .where("granted_on < visited_on")
        .groupBy("visit_id")
        .agg(
            F.expr("sum(grants) AS grants"), decimal_sum("amount").alias("total_amount")
        )
    )
    return intervals_df.join(interval_totals_df, "visit_id", "left").selectExpr(
        "visit_id",
        "beneficiary_id",
        "previous_visit_id",
        "datediff(visited_on, since) AS days_between",
        "coalesce(grants, 0) AS grants",
        "coalesce(total_amount, 0) AS total_amount",
        "income_change",
        "needs_resolved",
        "needs_new",
    )


def _get_visit_intervals(visits_df: DataFrame) -> DataFrame:
    """Pair each visit with the previous one. Window partitions hold at most one row per day."""
    dedup_key = ["beneficiary_id", "visited_on"]
    lag_expr = """lag(struct(visit_id, visited_on, income, needs))
                OVER (PARTITION BY beneficiary_id ORDER BY visited_on) AS earlier"""
    income_change = (
        "if(income >= 0 AND earlier.income >= 0, income - earlier.income, NULL)"
    )
    return (
        get_first_per_key(
            visits_df.dropna(subset=dedup_key), dedup_key, "visit_id DESC"
        )
        .withColumn("needs", F.array_compact("needs"))
        .selectExpr("*", lag_expr)
        .where("earlier IS NOT NULL")
        .selectExpr(
            "visit_id",
            *dedup_key,
            "earlier.visit_id AS previous_visit_id",
            "earlier.visited_on AS since",
            f"CAST({income_change} AS DECIMAL(19,4)) AS income_change",
            "array_size(array_except(earlier.needs, needs)) AS needs_resolved",
            "array_size(array_except(needs, earlier.needs)) AS needs_new",
        )
    )
