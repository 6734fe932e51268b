"""SparkSession builder with settings tuned for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition of one side fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Loads run the same plans for every batch, so their generated code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. These settings affect only performance, never results."""
    builder = SparkSession.builder.appName("almoner").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
