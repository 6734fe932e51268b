"""Approximate reports from fixed-size sketches, for when exact results aren't worth a shuffle."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from almoner.jobs.reports.spending import GRANT_YEAR
from almoner.jobs.targets import open_target
from almoner.operators.joins import join_groups
from almoner.operators.quantiles import exact_quantile
from almoner.schema import Table
from almoner.scratch import materialize_with_metrics
from almoner.sources import open_store
from almoner.tables import FACTS, INT, LONG

REACH_SKETCHES = Table(
    "reach_sketches",
    {"place_sk": LONG, "grant_year": INT, "grants": LONG, "sketch": BinaryType()},
    key=("place_sk", "grant_year"),
    optional=True,
)
# 2**14 registers give a standard error of 0.8%.
SKETCH_BITS = 14

QUANTILES = {
    "p50": Fraction(50, 100),
    "p90": Fraction(90, 100),
    "p99": Fraction(99, 100),
}
# The rank error of an estimate is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000
# Amounts at or above this value can lose precision when cast to double.
LARGEST_SAFE_AMOUNT = 10**11


def approx_people_reached(
    spark: SparkSession, mart: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct recipients per place and year, per place, per year and overall.

    Stores one HyperLogLog sketch per place and year. Distinct counts are not additive, but sketches
    can be merged, so the coarser grains are computed without rescanning the fact table.
    """
    facts_df = (
        open_store(spark, mart)
        .read(FACTS.only("person_sk", "place_sk", "granted_on"))
        .dropna()
    )
    sketches_df = facts_df.groupBy("place_sk", F.expr(GRANT_YEAR)).agg(
        F.expr("count(*) AS grants"),
        F.hll_sketch_agg("person_sk", SKETCH_BITS).alias("sketch"),
    )
    store = open_target(spark, target)
    with store.transaction() as transaction:
        transaction.overwrite(REACH_SKETCHES, sketches_df)
    return estimate_people_reached(store.read(REACH_SKETCHES))


def estimate_people_reached(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct recipients at all four grains by merging the stored sketches."""
    return (
        sketches_df.cube("place_sk", "grant_year")
        .agg(
            F.expr(
                "array('place_year', 'place', 'year', 'all')[grouping_id()] AS grain"
            ),
            F.expr("sum(grants) AS grants"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS people"),
        )
        .selectExpr("grain", "place_sk", "grant_year", "grants", "people")
    )


def approx_amount_quantiles(spark: SparkSession, mart: str) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per aid type and year, for setting thresholds.

    Each result is an amount present in the data. The sketches store doubles, so the rare group
    whose percentiles exceed double precision falls back to exact quantiles.
    """
    group_cols = ["aid_type", "grant_year"]
    facts_df = open_store(spark, mart).read(
        FACTS.only("aid_type", "granted_on", "amount")
    )
    facts_df = facts_df.where(
        "amount IS NOT NULL AND granted_on IS NOT NULL"
    ).selectExpr("*", GRANT_YEAR)
    probabilities = ", ".join(str(float(q)) for q in QUANTILES.values())
    percentiles = f"percentile_approx(CAST(amount AS DOUBLE), array({probabilities}), {QUANTILE_ACCURACY})"
    estimates_df = (
        facts_df.groupBy(*group_cols)
        .agg(F.expr("count(*) AS grants"), F.expr(f"{percentiles} AS found"))
        .selectExpr(
            *group_cols,
            "grants",
            *(
                f"try_cast(found[{i}] AS DECIMAL(19,4)) {name}"
                for i, name in enumerate(QUANTILES)
            ),
            f"exists(found, amount -> abs(amount) >= {LARGEST_SAFE_AMOUNT}) AS too_long",
        )
    )
    estimates_df, metrics = materialize_with_metrics(
        estimates_df, too_long="count_if(too_long)"
    )
    approx_df = estimates_df.where("NOT too_long").drop("too_long")
    if not metrics["too_long"]:
        return approx_df
    exact_df = estimates_df.where("too_long").select(*group_cols, "grants")
    fallback_df = join_groups(facts_df, exact_df, group_cols, "semi")
    for name, quantile in QUANTILES.items():
        exact_df = join_groups(
            exact_df,
            exact_quantile(fallback_df, group_cols, "amount", quantile, name),
            group_cols,
        )
    return approx_df.unionByName(exact_df)
