"""Grant demand forecasting for next year's budget."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.scratch import materialize_with_metrics
from almoner.sources import open_store
from almoner.tables import FACTS

# Prior strength: at this many grants a year, a type's own growth and overall growth weigh equally.
GROWTH_PRIOR_GRANTS = 500


def forecast_monthly_demand(
    spark: SparkSession, mart: str, year: int = 2023
) -> DataFrame:
    """Forecast grant counts per place, aid type and month of `year` from the previous two years.

    A single place has too few grants to estimate seasonality, so level and seasonality are fitted
    per aid type and allocated to places by historical share. ``baseline`` is the unadjusted monthly
    mean for the place and aid type.
    """
    facts = (
        open_store(spark, mart)
        .read(FACTS.only("place_sk", "aid_type", "granted_on"))
        .dropna()
    )
    history = (
        facts.where(
            f"granted_on BETWEEN DATE '{year - 2}-01-01' AND DATE '{year - 1}-12-31'"
        )
        .groupBy("place_sk", "aid_type", F.expr("month(granted_on) AS month"))
        .agg(
            F.expr("count(*) AS grants"),
            F.expr(f"count_if(year(granted_on) = {year - 1}) AS recent"),
        )
    )
    history, metrics = materialize_with_metrics(
        history, growth="(sum(recent) + 1) / (sum(grants - recent) + 1)"
    )
    overall_growth = metrics["growth"] or 1.0
    place_type_totals = history.groupBy("place_sk", "aid_type").agg(
        F.expr("sum(grants) AS grants")
    )
    # Some grants will go to places with no history for that aid type. The Good-Turing estimate of
    # their share is the share that went to places with exactly one grant.
    known_share = F.expr("1 - count_if(grants = 1) / (sum(grants) + 1) AS known_share")
    factors = _monthly_factors(history, overall_growth)
    factors = factors.join(
        place_type_totals.groupBy("aid_type").agg(known_share), "aid_type"
    )
    return place_type_totals.join(factors, "aid_type").selectExpr(
        "place_sk",
        "aid_type",
        f"make_date({year}, month, 1) AS forecast_month",
        "grants / 24 AS baseline",
        "grants / 24 * known_share * factor AS forecast",
    )


def _monthly_factors(history: DataFrame, overall_growth: float) -> DataFrame:
    """Return expected grants relative to the historical mean, per aid type and calendar month.

    Two years cannot distinguish a trend from a step change, so the second year's level is carried
    forward. Seasonal effects are shrunk towards zero by the share of variance that sampling noise
    would explain.
    """
    type_window = "OVER (PARTITION BY aid_type)"
    prior = GROWTH_PRIOR_GRANTS
    all_months = history.select("aid_type").distinct()
    all_months = all_months.selectExpr("*", "explode(sequence(1, 12))", "0L", "0L")
    return (
        history.drop("place_sk")
        .union(all_months)
        .groupBy("aid_type", "month")
        .agg(F.expr("sum(grants) AS grants"), F.expr("sum(recent) AS recent"))
        .selectExpr(
            "*",
            f"avg(grants) {type_window} AS mean",
            f"""(sum(recent) {type_window} + {prior * overall_growth!r}D)
                / (sum(grants - recent) {type_window} + {prior}) AS growth""",
        )
        .selectExpr("*", "grants / mean / pow(growth, (month - 6.5) / 12) AS seen")
        .selectExpr(
            "*",
            f"seen / avg(seen) {type_window} - 1 AS swing",
            f"greatest(0, 1 - try_divide(1 / mean, var_samp(seen) {type_window})) AS trust",
            "2 * growth / (1 + growth) AS level",
        )
        .selectExpr("aid_type", "month", "level * (1 + trust * swing) AS factor")
    )
