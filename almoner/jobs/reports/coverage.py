"""Reports on aid coverage, targeting, duration and unserved residents."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.dates import month_number, month_start
from almoner.functions.numbers import decimal_sum, safe_divide
from almoner.jobs.reports.spending import GRANT_MONTH, GRANT_YEAR
from almoner.operators.joins import lookup
from almoner.operators.ordering import with_positions
from almoner.operators.versions import get_latest_records
from almoner.plans.policy import DEFAULT_POLICY, Policy
from almoner.plans.registry import Registry, read_current_beneficiaries
from almoner.plans.star import aggregate_facts_by_member
from almoner.sources import open_store
from almoner.tables import AID_RECORDS, FACTS, LOCALITIES


def rolling_coverage(
    spark: SparkSession, source: str, mart: str | None = None
) -> DataFrame:
    """Count distinct recipients per locality for each month and its trailing 12-month window.

    Each recipient emits +1 in a month with aid and -1 in their next month with aid or 12 months
    later, whichever comes first. The running sum of these deltas is the exact distinct count.
    """
    mart_store = open_store(spark, mart or source)
    facts_df = mart_store.read(FACTS).where("granted_on IS NOT NULL")
    recipients_df = aggregate_facts_by_member(
        mart_store,
        facts_df,
        by=[GRANT_MONTH],
        person=["beneficiary_id"],
        place=["locality_id"],
        how="inner",
    )
    month_no = month_number("grant_month").alias("month_no")
    next_aid_month = "lead(month_no) OVER (PARTITION BY locality_id, beneficiary_id ORDER BY month_no)"
    monthly_df = (
        recipients_df.select("locality_id", "beneficiary_id", month_no)
        .distinct()
        .selectExpr("*", f"least({next_aid_month}, month_no + 12) AS lapse")
        .selectExpr(
            "locality_id", "stack(2, month_no, 1, lapse, -1) AS (month_no, step)"
        )
        .groupBy("locality_id", "month_no")
        .agg(F.expr("count_if(step = 1) AS people_month"), F.expr("sum(step) AS steps"))
        .selectExpr(
            "*",
            "sum(steps) OVER (PARTITION BY locality_id ORDER BY month_no) people_year",
        )
        .where("people_month > 0")
    )
    population_df = open_store(spark, source).read(LOCALITIES.only("population"))
    return monthly_df.join(
        population_df.where("population > 0"), "locality_id", "left"
    ).select(
        "locality_id",
        month_start("month_no").alias("grant_month"),
        "people_month",
        "people_year",
        safe_divide("1000 * people_year", "population").alias("per_1000"),
    )


def targeting_by_decile(spark: SparkSession, mart: str) -> DataFrame:
    """Aggregate yearly spending by recipient decile, from least to most vulnerable."""
    mart_store = open_store(spark, mart)
    valid_filter = (
        "granted_on IS NOT NULL AND amount > 0 AND vulnerability BETWEEN 0 AND 1"
    )
    aggregated_df = aggregate_facts_by_member(
        mart_store,
        mart_store.read(FACTS).where(valid_filter),
        by=[GRANT_YEAR],
        person=["beneficiary_id"],
        measures=["max(vulnerability) AS score"],
        how="inner",
    )
    recipients_df = aggregated_df.groupBy("grant_year", "beneficiary_id").agg(
        F.expr("max(score) AS score"), decimal_sum("amount").alias("amount")
    )
    decile = F.expr("CAST(10 * (position - 1) div group_size + 1 AS INT) AS decile")
    yearly_total = "sum(total_amount) OVER (PARTITION BY grant_year)"
    return (
        with_positions(
            recipients_df, ["score", "beneficiary_id"], group_by=["grant_year"]
        )
        .groupBy("grant_year", decile)
        .agg(
            F.expr("count(*) AS people"),
            F.expr("min(score) AS min_score"),
            F.expr("max(score) AS max_score"),
            decimal_sum("amount").alias("total_amount"),
        )
        .withColumn("amount_share", safe_divide("total_amount", yearly_total))
    )


def unserved_vulnerable_people(
    spark: SparkSession,
    source: str,
    first_day: date = date(2025, 7, 1),
    last_day: date = date(2025, 12, 31),
    threshold: Decimal = Decimal("0.75"),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return highly vulnerable residents with no aid in the period and their last prior grant date.

    Registrations that were merged into another are excluded.
    """
    store = open_store(spark, source)
    people_df = read_current_beneficiaries(
        store, "locality_id", "raw_score", "merged_into"
    )
    people_df = people_df.withColumn("vulnerability", policy.vulnerability())
    vulnerable_df = lookup(
        people_df.where(f"merged_into IS NULL AND vulnerability >= {threshold}"),
        Registry(store, policy).localities.where("in_scope"),
        "locality_id",
        "semi",
        spread_by="beneficiary_id",
    )
    last_grants_df = (
        get_latest_records(
            store.read(AID_RECORDS.only("beneficiary_id", "granted_on")), "aid_id"
        )
        .where(f"granted_on <= DATE '{last_day}'")
        .groupBy("beneficiary_id")
        .agg(F.expr("max(granted_on) AS last_granted_on"))
    )
    return (
        vulnerable_df.join(last_grants_df, "beneficiary_id", "left")
        .where(f"last_granted_on IS NULL OR last_granted_on < DATE '{first_day}'")
        .selectExpr("beneficiary_id", "locality_id", "vulnerability", "last_granted_on")
    )


def assistance_spells(spark: SparkSession, mart: str) -> DataFrame:
    """Find spells of consecutive months with aid for each beneficiary and aid type."""
    mart_store = open_store(spark, mart)
    facts_df = mart_store.read(FACTS).where("granted_on IS NOT NULL")
    monthly_df = aggregate_facts_by_member(
        mart_store,
        facts_df,
        by=["aid_type", GRANT_MONTH],
        person=["beneficiary_id"],
        how="inner",
    )
    # Aggregate to one row per month to bound the window partitions below, regardless of how many
    # surrogate keys a beneficiary has.
    monthly_df = monthly_df.groupBy("beneficiary_id", "aid_type", "grant_month").agg(
        F.expr("sum(grants) AS grants"), decimal_sum("amount").alias("amount")
    )
    # Gaps and islands: month number minus row number is constant across consecutive months.
    row_number = F.expr(
        "row_number() OVER (PARTITION BY beneficiary_id, aid_type ORDER BY grant_month)"
    )
    return (
        monthly_df.withColumn("spell", month_number("grant_month") - row_number)
        .groupBy("beneficiary_id", "aid_type", "spell")
        .agg(
            F.expr("min(grant_month) AS first_month"),
            F.expr("max(grant_month) AS last_month"),
            F.expr("CAST(count(*) AS INT) AS month_count"),
            F.expr("sum(grants) AS grants"),
            decimal_sum("amount").alias("total_amount"),
        )
        .drop("spell")
    )
