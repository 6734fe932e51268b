"""DataFrame size estimates from query plan statistics, available before execution."""

from pyspark.sql import DataFrame, SparkSession


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, which is derived from file sizes."""
    return _get_plan_bytes(df._jdf.queryExecution().optimizedPlan())


def get_input_bytes(df: DataFrame) -> int:
    """Return the total input size of `df`. Unlike the size estimate, it isn't inflated by joins."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_get_plan_bytes(leaves.apply(i)) for i in range(leaves.size()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def fits_broadcast(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def _get_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
