"""Vulnerability imputation and household segmentation from social workers' home visits."""

import logging
from functools import partial, reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.concurrency import run_concurrently
from almoner.plans.policy import DEFAULT_POLICY, Policy
from almoner.plans.registry import read_current_beneficiaries
from almoner.scratch import materialize_with_metrics
from almoner.sources import open_store
from almoner.tables import HOME_VISITS

logger = logging.getLogger(__name__)

# Values outside these ranges are sentinel codes for "not asked".
_MEMBERS = "if(members BETWEEN 1 AND 30, members, NULL)"
_ROOMS = "if(rooms BETWEEN 1 AND 30, rooms, NULL)"
_NEED_COUNT = "if(needs IS NULL, NULL, size(array_distinct(array_compact(needs))))"
_TRAITS = """array_compact(array_append(
    transform(coalesce(needs, array()), need -> concat('needs ', need)),
    concat('floor of ', dwelling.flooring)))"""

LIVING_CONDITIONS = (
    _MEMBERS,
    _ROOMS,
    f"ln({_MEMBERS} / {_ROOMS})",
    "ln(income)",
    "if(income >= 0, CAST(income = 0 AS INT), NULL)",
    "CAST(dwelling.piped_water AS INT)",
    "CAST(dwelling.electricity AS INT)",
    _NEED_COUNT,
)
# Number of feature hashing buckets for needs and flooring types.
TRAIT_FEATURES = 256
_FEATURES = f"""concat(
    conditions,
    transform(sequence(0L, {TRAIT_FEATURES - 1}L), n -> coalesce(traits[n] / visits, 0D)))"""


def impute_vulnerability(
    spark: SparkSession, source: str, folds: int = 3, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate each visited beneficiary's vulnerability from their visits, using ridge regression.

    Beneficiaries are hashed into folds, and each fold is predicted by a model trained on the
    others. Where ``observed`` is known, its difference from ``estimate`` is an out-of-sample error.
    """
    store = open_store(spark, source)
    min_score = policy.lowest_score
    max_score = policy.highest_score
    scaled_score = (
        f"CAST(raw_score - ({min_score}) AS DOUBLE) / ({max_score - min_score})"
    )
    people = read_current_beneficiaries(store, "raw_score").selectExpr(
        "beneficiary_id",
        f"if(raw_score BETWEEN {min_score} AND {max_score}, {scaled_score}, NULL) AS observed",
        f"pmod(xxhash64(beneficiary_id), {folds}) AS fold",
    )
    people, metrics = materialize_with_metrics(
        people.join(_household_features(store.read(HOME_VISITS)), "beneficiary_id"),
        first="min(if(observed IS NULL, NULL, fold))",
        last="max(if(observed IS NULL, NULL, fold))",
    )
    people = people.withColumn("features", array_to_vector(F.expr(_FEATURES)))

    def predict_fold(fold: int) -> DataFrame:
        holdout_df = people.where(f"fold = {fold}")
        if {metrics["first"], metrics["last"]} <= {None, fold}:
            return holdout_df.withColumn("prediction", F.lit(0.5))
        train_df = people.where(f"fold <> {fold} AND observed IS NOT NULL")
        regression = LinearRegression(
            labelCol="observed", regParam=0.003, solver="normal"
        )
        return regression.fit(train_df).transform(holdout_df)

    predictions = run_concurrently(
        spark, *(partial(predict_fold, fold) for fold in range(folds))
    )
    return reduce(DataFrame.unionByName, predictions).selectExpr(
        "beneficiary_id", "observed", "least(greatest(prediction, 0D), 1D) AS estimate"
    )


def _household_features(visits: DataFrame) -> DataFrame:
    """Return mean living conditions, missing-value flags and trait counts per beneficiary."""
    conditions = F.array(
        *(F.expr(f"coalesce(avg({expr}), 0D)") for expr in LIVING_CONDITIONS),
        *(F.expr(f"if(count({expr}) = 0, 1D, 0D)") for expr in LIVING_CONDITIONS),
    )
    trait_buckets = f"array_distinct(transform({_TRAITS}, t -> pmod(xxhash64(t), {TRAIT_FEATURES})))"
    trait_counts = (
        visits.selectExpr("beneficiary_id", f"explode({trait_buckets}) AS feature")
        .groupBy("beneficiary_id", "feature")
        .count()
        .groupBy("beneficiary_id")
        .agg(F.expr("map_from_entries(collect_list(struct(feature, count))) AS traits"))
    )
    return (
        visits.groupBy("beneficiary_id")
        .agg(conditions.alias("conditions"), F.expr("count(*) AS visits"))
        .join(trait_counts, "beneficiary_id", "left")
    )


def segment_households(
    spark: SparkSession, source: str, segments: int = 5, max_passes: int = 300
) -> DataFrame:
    """Cluster complete visits by household size, rooms, income and number of needs, using k-means.

    Features are standardised first so that none dominates because of its scale. Logs a warning if
    k-means has not converged before reaching `max_passes` iterations.
    """
    visits = open_store(spark, source).read(
        HOME_VISITS.only("members", "rooms", "income", "needs")
    )
    points = visits.where("income >= 0").selectExpr(
        "visit_id",
        f"{_MEMBERS} AS members",
        f"{_ROOMS} AS rooms",
        "log1p(income) AS log_income",
        f"coalesce({_NEED_COUNT}, 0) AS need_count",
    )
    feature_names = points.columns[1:]
    points, moments = materialize_with_metrics(
        points.dropna(),
        **{f"mean_{name}": f"avg({name})" for name in feature_names},
        **{f"spread_{name}": f"stddev_pop({name})" for name in feature_names},
    )
    if not any(moments[f"spread_{name}"] for name in feature_names):
        return points.selectExpr("visit_id", "need_count", "0 AS segment")

    def z_score_sql(name: str) -> str:
        mean = moments[f"mean_{name}"]
        stddev = moments[f"spread_{name}"]
        return f"({name} - {mean!r}D) / {stddev!r}D" if stddev else "0D"

    features = F.expr(f"array({', '.join(map(z_score_sql, feature_names))})")
    points = points.withColumn("features", array_to_vector(features))
    kmeans = KMeans(
        k=segments, maxIter=max_passes, tol=0.01, seed=1, predictionCol="segment"
    )
    model = kmeans.fit(points)
    if model.summary.numIter >= max_passes:
        logger.warning(
            "the household segments had not settled after %d passes", max_passes
        )
    return model.transform(points).selectExpr("visit_id", "need_count", "segment")
