"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table outlives any executor, cuts the lineage of iterative jobs, and tells the optimizer
its true size.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from almoner.files import TemporaryFolder, parquet_writer, write_parquet

# Used for full copies of a batch, which are rewritten on every attempt.
HIGH_COMPRESSION_CODEC = "zstd"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="almoner-"))
    return sc.getCheckpointDir()


def create_temporary_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create a subfolder of the checkpoint folder that lasts until the application exits."""
    return TemporaryFolder(
        spark, f"{get_checkpoint_folder(spark)}/almoner-{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block on exit, so that they don't accumulate."""
    folder = create_temporary_folder(spark, "scratch")
    token = _scope.set(folder.uri)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once, write them to Parquet, and return a DataFrame that reads the files."""
    return write_parquet(rows, _new_scratch_path(rows.sparkSession))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete the intermediate tables it created."""
    path = _new_scratch_path(spark)
    with scratch_scope(spark):
        return write_parquet(compute(), path)


def materialize_sequentially(
    spark: SparkSession, dfs: Iterable[DataFrame]
) -> DataFrame:
    """Append one or more DataFrames with the same schema to a single table, one at a time."""
    path = _new_scratch_path(spark)
    for df in dfs:
        parquet_writer(df).parquet(path, "append")
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, keep: str = "true", codec: str | None = None, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows matching `keep` and compute SQL aggregates over all rows in one pass.

    Metrics are collected in the write stage, where Spark counts a retried task only once.
    Files are compressed with `codec`, which defaults to the session's setting.
    """
    observation = Observation()
    metrics = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    filtered_df = rows.observe(observation, *metrics).where(keep)
    materialized_df = write_parquet(
        filtered_df, _new_scratch_path(rows.sparkSession), codec
    )
    return materialized_df, observation.get


def _new_scratch_path(spark: SparkSession) -> str:
    return f"{_scope.get() or create_temporary_folder(spark, 'scratch').uri}/{uuid.uuid4().hex}"
