"""Reports on aid spending by location, period and recipient."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.dates import month_number
from almoner.functions.numbers import decimal_sum, safe_divide
from almoner.operators.joins import join_groups, lookup
from almoner.operators.skew import HotKeys
from almoner.operators.subtotals import cube, rollup, compute_subtotals
from almoner.plans.extract import extract
from almoner.plans.policy import DEFAULT_POLICY, Policy
from almoner.plans.registry import Registry
from almoner.plans.star import aggregate_facts_by_member
from almoner.plans.transform import get_current_records
from almoner.sources import open_store
from almoner.tables import FACTS

GRANT_YEAR = "year(granted_on) AS grant_year"
GRANT_MONTH = "trunc(granted_on, 'month') AS grant_month"

VULNERABILITY_BAND = """CASE WHEN vulnerability BETWEEN 0.00 AND 0.33 THEN 'low'
                             WHEN vulnerability BETWEEN 0.34 AND 0.66 THEN 'medium'
                             WHEN vulnerability BETWEEN 0.67 AND 1.00 THEN 'high'
                             ELSE 'unknown' END"""
AGE_BAND = """CASE WHEN grant_year - year(birth_date) BETWEEN 0 AND 29 THEN 'young'
                   WHEN grant_year - year(birth_date) BETWEEN 30 AND 59 THEN 'adult'
                   WHEN grant_year - year(birth_date) BETWEEN 60 AND 110 THEN 'senior'
                   ELSE 'unknown' END"""
_REACH_AND_SPENDING = (
    "grants",
    "distinct_ids AS people",
    "CAST(coalesce(amount, 0) AS DECIMAL(38,4)) AS total_amount",
)


def aid_by_locality_year(
    spark: SparkSession, source: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate grants, recipients, spending and mean vulnerability by in-scope locality and year.

    Reads the raw source and pre-aggregates by beneficiary and year. This reduces even a collective
    beneficiary (a hot key) to one row per year, so the row count is the distinct recipient count.
    """
    store = open_store(spark, source)
    registry = Registry(store, policy)
    people_df = registry.people.select("beneficiary_id", "locality_id", "vulnerability")
    yearly_df = (
        get_current_records(extract(store))
        .where("exact_amount IS NOT NULL")
        .groupBy("beneficiary_id", F.expr(GRANT_YEAR))
        .agg(F.expr("count(*) AS grants"), F.expr("sum(exact_amount) AS amount"))
    )
    residents_df = lookup(
        yearly_df.join(people_df, "beneficiary_id"),
        registry.localities.where("in_scope"),
        "locality_id",
        "inner",
        spread_by="beneficiary_id",
        hot=HotKeys(people_df, "locality_id"),
    )
    weighted_mean = safe_divide(
        "sum(grants * vulnerability)", "sum(if(vulnerability IS NULL, 0, grants))"
    )
    return residents_df.groupBy("locality_id", "grant_year", "locality").agg(
        F.expr("sum(grants) AS grants"),
        F.expr("count(*) AS people"),
        decimal_sum("amount").alias("total_amount"),
        weighted_mean.alias("mean_vulnerability"),
    )


def star_aggregate(spark: SparkSession, mart: str) -> DataFrame:
    """Roll up the mart's measures by year, department and locality, including the grand total.

    ``depth`` is the number of these dimensions that a row is grouped by.
    """
    mart_store = open_store(spark, mart)
    aggregated_df = aggregate_facts_by_member(
        mart_store,
        mart_store.read(FACTS),
        by=[GRANT_YEAR],
        person=["beneficiary_id"],
        place=["department", "locality_id"],
        measures=["sum(vulnerability) AS index_sum", "count(vulnerability) AS indexed"],
    )
    rollup_cols = ["grant_year", "department", "locality_id"]
    sum_cols = ["grants", "amount", "index_sum", "indexed"]
    totals_df = compute_subtotals(
        aggregated_df, rollup(rollup_cols), sum_cols, "beneficiary_id"
    )
    totals_df = totals_df.withColumn(
        "mean_vulnerability", safe_divide("index_sum", "indexed")
    )
    return totals_df.selectExpr(
        "depth", *rollup_cols, *_REACH_AND_SPENDING, "mean_vulnerability"
    )


def recipient_profile_cube(spark: SparkSession, mart: str) -> DataFrame:
    """Build a cube of aid by vulnerability band, age band and sex; ``all`` marks subtotals."""
    mart_store = open_store(spark, mart)
    aggregated_df = aggregate_facts_by_member(
        mart_store,
        mart_store.read(FACTS),
        by=[GRANT_YEAR, f"{VULNERABILITY_BAND} AS vulnerability_band"],
        person=["beneficiary_id", "birth_date", "sex"],
    )
    sex = "if(sex IN ('F', 'M', 'X'), sex, 'unknown')"
    aggregated_df = aggregated_df.withColumns(
        {"age_band": F.expr(AGE_BAND), "sex": F.expr(sex)}
    )
    cube_cols = ["vulnerability_band", "age_band", "sex"]
    totals_df = compute_subtotals(
        aggregated_df, cube(cube_cols), ["grants", "amount"], "beneficiary_id"
    )
    return totals_df.fillna("all", cube_cols).selectExpr(
        *cube_cols, *_REACH_AND_SPENDING
    )


def monthly_spending_trend(spark: SparkSession, mart: str) -> DataFrame:
    """Compute monthly, year-to-date and year-over-year spending per department and aid type."""
    mart_store = open_store(spark, mart)
    facts_df = mart_store.read(FACTS).where("granted_on IS NOT NULL")
    monthly_df = (
        aggregate_facts_by_member(
            mart_store, facts_df, by=["aid_type", GRANT_MONTH], place=["department"]
        )
        .groupBy("department", "aid_type", "grant_month")
        .agg(decimal_sum("amount").alias("total_amount"))
    )
    ytd_window = (
        "PARTITION BY department, aid_type, year(grant_month) ORDER BY month_no"
    )
    yoy_window = """PARTITION BY department, aid_type ORDER BY month_no
                  RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING"""
    return (
        monthly_df.withColumn("month_no", month_number("grant_month"))
        .selectExpr("*", f"sum(total_amount) OVER ({yoy_window}) AS year_before")
        .selectExpr(
            *monthly_df.columns,
            f"sum(total_amount) OVER ({ytd_window}) AS year_to_date",
            "year_before",
        )
        .withColumn("growth", safe_divide("total_amount - year_before", "year_before"))
    )


def top_recipients(spark: SparkSession, mart: str, top: int = 10) -> DataFrame:
    """Return the top recipients by amount per department and year, with their share of spending."""
    mart_store = open_store(spark, mart)
    group_cols = ["department", "grant_year"]
    facts_df = mart_store.read(FACTS).where("granted_on IS NOT NULL AND amount > 0")
    aggregated_df = aggregate_facts_by_member(
        mart_store,
        facts_df,
        by=[GRANT_YEAR],
        person=["beneficiary_id"],
        place=["department"],
        how="inner",
    )
    spending_df = aggregated_df.groupBy(*group_cols).agg(
        decimal_sum("amount").alias("spending")
    )
    # The rank filter is pushed down, so each task shuffles only its local top rows per group.
    rank_window = (
        "PARTITION BY department, grant_year ORDER BY total_amount DESC, beneficiary_id"
    )
    top_df = (
        aggregated_df.groupBy(*group_cols, "beneficiary_id")
        .agg(
            F.expr("sum(grants) AS grants"), decimal_sum("amount").alias("total_amount")
        )
        .selectExpr("*", f"row_number() OVER ({rank_window}) AS rank_no")
        .where(F.col("rank_no") <= top)
    )
    return join_groups(top_df, spending_df, group_cols).select(
        *group_cols,
        "rank_no",
        "beneficiary_id",
        "grants",
        "total_amount",
        safe_divide("total_amount", "spending").alias("amount_share"),
    )
