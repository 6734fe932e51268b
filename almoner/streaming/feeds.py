"""Read a stream and apply each micro-batch to a mart exactly once."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from almoner.concurrency import run_concurrently
from almoner.errors import SchemaError
from almoner.files import parquet_schema
from almoner.plans.audit import LoadState, AuditRecord, audited, read_load_state
from almoner.plans.extract import Extent
from almoner.plans.retry import Backoff
from almoner.schema import Table
from almoner.scratch import scratch_scope
from almoner.sources import Store, Transaction

# Holds each feed row's source file path and the names of the row's null columns.
SOURCE_FILE_COLUMN = "_origin"


def read_feed(
    spark: SparkSession, path: str, table: Table, files_per_increment: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive anywhere under `path`, using the declared schema.

    Spark reads a column missing from a file as nulls, which would retract valid facts. Each row
    therefore includes `SOURCE_FILE_COLUMN`, which a `Sink` uses to reject such files.
    """
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", "true")
    if files_per_increment:
        reader = reader.option("maxFilesPerTrigger", files_per_increment)
    null_checks = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in table.columns
    )
    source_file_expr = f"struct(_metadata.file_path AS path, concat_ws(' ', {null_checks}) AS nulls) AS {SOURCE_FILE_COLUMN}"
    return reader.parquet(path).selectExpr("*", source_file_expr)


def select_declared_columns(stream_df: DataFrame, table: Table) -> DataFrame:
    """Select the table's declared columns, plus `SOURCE_FILE_COLUMN` if present."""
    metadata_types = {
        field.name: field.dataType
        for field in stream_df.schema
        if field.name == SOURCE_FILE_COLUMN
    }
    return replace(table, types={**table.types, **metadata_types}).conform(stream_df)


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch and the audited transaction that receives its writes."""

    rows: DataFrame
    extent: Extent
    run: AuditRecord
    transaction: Transaction
    position: LoadState


@dataclass(frozen=True)
class Sink:
    """A streaming sink that writes to a mart and checkpoints to the shared folder `progress`.

    `every` is the trigger interval, such as "1 minute". If it is unset, the query processes the
    available data and stops. A query restarted with the same folder resumes from its checkpoint.
    """

    mart: Store
    progress: str
    every: str | None = None
    backoff: Backoff = Backoff()

    def start(
        self,
        stream_df: DataFrame,
        job_name: str,
        process_batch: Callable[[MicroBatch], None],
    ) -> StreamingQuery:
        """Start a query that processes each micro-batch and writes one audit row for it.

        Spark replays a micro-batch if the query stopped before checkpointing it. The replay is
        skipped if the audit log shows that the batch was already committed.
        """

        def attempt_batch(rows: DataFrame, batch_id: str, wait_time: float) -> None:
            self.mart.refresh()
            with scratch_scope(self.mart.spark):
                load_state = read_load_state(self.mart, batch_id)
                if not load_state.succeeded:
                    audit_record = AuditRecord(
                        job_name, batch_id, load_state.attempts + 1, wait_time
                    )
                    with audited(self.mart, audit_record) as transaction:
                        data_df = rows.drop(SOURCE_FILE_COLUMN)
                        batch = MicroBatch(
                            data_df,
                            Extent(data_df),
                            audit_record,
                            transaction,
                            load_state,
                        )
                        validate = partial(_validate_file_schemas, rows)
                        stage = partial(process_batch, batch)
                        run_concurrently(rows.sparkSession, validate, stage)

        def handle_batch(rows: DataFrame, epoch_id: int) -> None:
            query_id = rows.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.backoff.retry(
                lambda wait_time: attempt_batch(
                    rows, f"{query_id}/{epoch_id}", wait_time
                )
            )

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(handle_batch).trigger(**trigger)
        return writer.option("checkpointLocation", self.progress).start()


def _validate_file_schemas(rows: DataFrame) -> None:
    """Raise `SchemaError` if a file listed in `SOURCE_FILE_COLUMN` is missing a declared column.

    Only files with an all-null column need their schema inspected. A type mismatch already fails
    the scan itself.
    """
    if SOURCE_FILE_COLUMN not in rows.columns:
        return
    all_null_expr = """reduce(nulls, split(nulls[0], ' '),
                            (so_far, more) -> array_intersect(so_far, split(more, ' ')))"""
    candidate_files_df = (
        rows.groupBy(f"{SOURCE_FILE_COLUMN}.path")
        .agg(F.expr(f"collect_set({SOURCE_FILE_COLUMN}.nulls) AS nulls"))
        .selectExpr("path", f"array_remove({all_null_expr}, '') AS columns")
        .where("size(columns) > 0")
    )
    for path, null_columns in candidate_files_df.toLocalIterator():
        file_columns = {
            name.lower()
            for name in parquet_schema(rows.sparkSession, unquote(path)).names
        }
        if missing := [name for name in null_columns if name not in file_columns]:
            raise SchemaError(f"{path} lacks the declared columns {', '.join(missing)}")
