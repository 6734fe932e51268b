"""A table store backed by Parquet files in a directory.

A directory that this library never wrote to holds each table as ``<name>.parquet``, partitioned or
not. Files are immutable. A transaction writes new partition directories under ``data/``, then
renames a small manifest into ``_published/`` that lists the current partitions of each table.
Commits are therefore atomic, and reads are plain Parquet scans.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from almoner.errors import ConcurrentWriteError
from almoner.files import Folder, TemporaryFolder, parquet_schema, parquet_writer
from almoner.schema import Table
from almoner.sizes import fits_broadcast, get_input_bytes, get_shuffle_partitions
from almoner.sources.span import Span
from almoner.sources.splits import read_in_pages
from almoner.sources.store import Store, Throttle, Transaction

# Each write is partitioned by transaction, the table's own partition columns and key range.
WRITE, KEY_RANGE = "written_by", "key_range"
LEAST_FILE_BYTES = 16 * 2**20
MOST_FILE_BYTES = 128 * 2**20
MAX_ROWS_PER_FILE = 10_000_000
# An update rewrites the partition containing its key, so at most about this many files.
FILES_PER_RANGE = 8
# Up to this size, a full table scan is faster than working out which partitions to prune.
SMALL_TABLE_BYTES = 4 * 2**20
# A small table, such as a log, is compacted after this many appends.
MAX_SMALL_WRITES = 24
# Spark's size estimate exceeds this value when the input size is unknown.
_UNKNOWN_BYTES = 2**62
# True for a tombstone (a key to delete), false for an existing row, and null for a new row.
_TOMBSTONE_COLUMN = "_removes"


@dataclass(frozen=True)
class _TableLayout:
    """A stored table's schema, partition columns and partitions as (root, relative path) pairs."""

    schema: StructType
    partitioned_by: tuple[str, ...] = ()
    partitions: frozenset[tuple[str, str]] = frozenset()

    def scans(self, spark: SparkSession) -> Iterator[tuple[str, int, DataFrame]]:
        """Yield each root with its partition depth and a scan of its partitions."""
        for root in sorted({root for root, _ in self.partitions}):
            paths = sorted(
                path for path_root, path in self.partitions if path_root == root
            )
            reader = spark.read.schema(self.schema)
            depth = paths[0].count("=")
            if depth:
                reader = reader.option("basePath", root)
            yield root, depth, reader.parquet(
                *(f"{root}/{path}".rstrip("/") for path in paths)
            )

    def rows(self, spark: SparkSession) -> DataFrame:
        if not self.partitions:
            return Table(
                "", {field.name: field.dataType for field in self.schema}, ()
            ).empty(spark)
        dfs = (df.drop(WRITE, KEY_RANGE) for _, _, df in self.scans(spark))
        return reduce(DataFrame.unionByName, dfs)

    def holding(self, keys_df: DataFrame) -> _TableLayout:
        """Prune to partitions with a key in `keys_df`. A single small partition is always kept."""
        spark = keys_df.sparkSession
        first_key = keys_df.columns[0]
        range_filter = F.lit(True)
        is_large = get_input_bytes(self.rows(spark)) > SMALL_TABLE_BYTES
        if len(self.partitions) == 1 and not is_large:
            return self
        if is_large and isinstance(keys_df.schema[first_key].dataType, IntegralType):
            # Parquet min/max statistics let the scan skip row groups outside this range.
            range_filter = F.col(first_key).between(
                *keys_df.agg(F.min(first_key), F.max(first_key)).first()
            )
        matched_partitions = set()
        for root, depth, df in self.scans(spark):
            path = F.regexp_extract(
                "_metadata.file_path", f"((?:/[^/]+){{{depth}}})/[^/]+$", 1
            )
            stored_keys_df = df.where(range_filter).select(
                *keys_df.columns, path.alias(WRITE)
            )
            paths = (
                stored_keys_df.join(keys_df, keys_df.columns, "semi")
                .select(WRITE)
                .distinct()
                .collect()
            )
            matched_partitions |= {
                (root, unquote(path).removeprefix("/")) for (path,) in paths
            }
        return replace(self, partitions=frozenset(matched_partitions))


class FolderStore(Store):
    """A snapshot of the directory's tables as of the last open or refresh, plus its own writes.

    Later commits by other writers are not visible, so reads are consistent across tables.
    With a `throttle`, tables are read in pages of bounded size with limited concurrency.
    """

    def __init__(
        self, spark: SparkSession, location: str, throttle: Throttle | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.throttle = throttle
        self.version = 0
        self._published: dict[str, _TableLayout] = {}
        self._inherited: dict[str, StructType] = {}
        self.refresh()

    def refresh(self) -> None:
        """Load the latest published version, found by exponential search."""
        version, step = self.version, 1
        while self.folder.exists(_get_manifest_path(version + step)):
            version, step = version + step, step * 2
        while step := step // 2:
            if self.folder.exists(_get_manifest_path(version + step)):
                version += step
        if version != self.version:
            manifest = json.loads(self.folder.read(_get_manifest_path(version)))
            self._published = {
                name: self._from_entry(entry) for name, entry in manifest.items()
            }
            self.version = version

    def has(self, table: Table) -> bool:
        return table.name in self._published or self.folder.exists(
            f"{table.name}.parquet"
        )

    def is_small(self, table: Table) -> bool:
        return (
            not self.has(table)
            or get_input_bytes(self.scan(table)) <= SMALL_TABLE_BYTES
        )

    def greatest(self, table: Table, span: Span) -> Any:
        df = self.read(replace(table, key=()).only(span.column), span)
        return df.selectExpr(f"max({span.column})").first()[0]

    def share(self, source: FolderStore, tables: Iterable[Table]) -> None:
        """Shallow-clone tables from another store by referencing its immutable partitions."""
        self.publish(
            {table.name: source.layout(table) for table in tables}, after=self.version
        )

    def compact(self, tables: Iterable[Table]) -> None:
        """Rewrite the tables to merge small files left by frequent batches. Data is unchanged."""
        with self.transaction() as transaction:
            for table in filter(self.has, tables):
                transaction.rewrite(table)

    def scan(self, table: Table) -> DataFrame:
        """Validate the table's schema and read all of its stored columns."""
        return self.layout(table).rows(self.spark)

    def stored_schema(self, table: Table) -> StructType:
        """Return the table's schema from the manifest, falling back to its Parquet files."""
        if table.name in self._published:
            return self._published[table.name].schema
        if table.name not in self._inherited:
            path = f"{self.folder.uri}/{table.name}.parquet"
            self._inherited[table.name] = parquet_schema(self.spark, path)
        return self._inherited[table.name]

    def layout(self, table: Table) -> _TableLayout:
        """Validate an existing table's schema and return its storage layout."""
        table.check(schema := self.stored_schema(table))
        if table.name in self._published:
            return self._published[table.name]
        root = Folder(self.spark, f"{self.folder.uri}/{table.name}.parquet")
        paths = root.partitions() or [""]
        partition_columns = (
            unquote(segment.partition("=")[0])
            for segment in paths[0].split("/")
            if segment
        )
        return _TableLayout(
            schema,
            tuple(partition_columns),
            frozenset((root.uri, path) for path in paths),
        )

    def publish(self, layouts: Mapping[str, _TableLayout], after: int) -> None:
        """Publish version ``after + 1``, or raise `ConcurrentWriteError` if it already exists."""
        published = {**self._published, **layouts}
        manifest = {name: self._to_entry(layout) for name, layout in published.items()}
        if not self.folder.write_once(
            _get_manifest_path(after + 1), json.dumps(manifest).encode()
        ):
            raise ConcurrentWriteError(
                f"another writer has published to {self.folder.uri}"
            )
        self.version, self._published = after + 1, published

    def _read(self, table: Table, span: Span | None) -> DataFrame:
        layout = self.layout(table)

        def build_scan(spark: SparkSession) -> DataFrame:
            df = layout.rows(spark)
            if span:
                df = df.where(span.spark_sql())
                if (
                    date_column := table.day_folders.get(span.column)
                ) in layout.partitioned_by:
                    df = df.where(span.days_sql(date_column))
            return table.conform(df)

        return (
            read_in_pages(self.spark, build_scan, self.throttle)
            if self.throttle
            else build_scan(self.spark)
        )

    def _begin(self) -> Transaction:
        return _FolderTransaction(self)

    def _to_entry(self, layout: _TableLayout) -> dict[str, Any]:
        """Build a manifest entry. Roots inside the store are relative so that it can be moved."""
        store_prefix = f"{self.folder.uri}/"
        partitions = sorted(
            (root.removeprefix(store_prefix), path) for root, path in layout.partitions
        )
        return {
            "schema": layout.schema.jsonValue(),
            "partitioned_by": layout.partitioned_by,
            "partitions": partitions,
        }

    def _from_entry(self, entry: Mapping[str, Any]) -> _TableLayout:
        # Version 0.1 manifests list plain paths and omit the schema of shallow-cloned tables.
        raw_partitions = entry.get(
            "partitions", [(path, "") for path in entry.get("paths", ())]
        )
        store_uri = self.folder.uri
        partitions = [
            (root if ":/" in root else f"{store_uri}/{root}", path)
            for root, path in raw_partitions
        ]
        if "schema" in entry:
            schema = StructType.fromJson(entry["schema"])
        else:
            schema = parquet_schema(self.spark, partitions[0][0])
        return _TableLayout(
            schema, tuple(entry.get("partitioned_by", ())), frozenset(partitions)
        )


class _FolderTransaction(Transaction):
    def __init__(self, store: FolderStore):
        super().__init__()
        self._store = store
        self._version = store.version
        self._name = f"{WRITE}=w{uuid.uuid4().hex}"
        self._staging: list[TemporaryFolder] = []
        self._layouts: dict[str, _TableLayout] = {}
        self._may_be_published = False

    def write(
        self, table: Table, df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Rewrite only the partitions that contain a replaced key; appends need no rewrite."""
        df = table.conform(df)
        current_layout = self._stored(table)
        keys_df = None if replacing is None else replacing.select(*table.key)
        if self._is_scattered(current_layout):
            rewrite_layout = current_layout
        else:
            rewrite_layout = (
                _TableLayout(current_layout.schema)
                if keys_df is None
                else current_layout.holding(keys_df)
            )
        existing_df = rewrite_layout.rows(df.sparkSession)
        if keys_df is not None and rewrite_layout.partitions:
            if current_layout.partitioned_by or fits_broadcast(keys_df):
                existing_df = existing_df.join(keys_df, keys_df.columns, "anti")
            else:
                # Tombstones reuse the write's range partitioning, which avoids an extra shuffle.
                tombstones_df = keys_df.dropna().withColumn(
                    _TOMBSTONE_COLUMN, F.lit(True)
                )
                existing_df = existing_df.withColumn(_TOMBSTONE_COLUMN, F.lit(False))
                existing_df = existing_df.unionByName(
                    tombstones_df, allowMissingColumns=True
                )
        base_layout = replace(
            current_layout,
            partitions=current_layout.partitions - rewrite_layout.partitions,
        )
        self._add(
            table, base_layout, df.unionByName(existing_df, allowMissingColumns=True)
        )

    def overwrite(self, table: Table, df: DataFrame) -> None:
        partition_columns = self._stored(table.only()).partitioned_by
        layout = _TableLayout(
            table.schema,
            tuple(name for name in partition_columns if name in table.types),
        )
        self._add(table, layout, table.conform(df))

    def rewrite(self, table: Table) -> None:
        layout = self._stored(table)
        self._add(
            table,
            replace(layout, partitions=frozenset()),
            layout.rows(self._store.spark),
        )

    def log(self, table: Table, row: Mapping[str, Any]) -> None:
        arrow_table = table.arrow([row])
        layout = self._stored(table)
        if layout.partitioned_by or self._is_scattered(layout):
            self.write(
                table, self._store.spark.createDataFrame(arrow_table, table.schema)
            )
            return
        buffer = pa.BufferOutputStream()
        pq.write_table(arrow_table, buffer)
        folder = self._new_folder(table)
        folder.write(f"{KEY_RANGE}=0/row.parquet", buffer.getvalue().to_pybytes())
        self._enter(table, layout, folder)

    def commit(self) -> None:
        if not self._layouts:
            return
        # If the rename response is lost, the files may be live. Only a conflict rules that out.
        self._may_be_published = True
        for folder in self._staging:
            folder.keep()
        try:
            self._store.publish(self._layouts, after=self._version)
        except ConcurrentWriteError:
            self._may_be_published = False
            raise

    def close(self) -> None:
        if not self._may_be_published:
            for folder in self._staging:
                folder.remove()

    def _stored(self, table: Table) -> _TableLayout:
        if self._store.has(table):
            return self._store.layout(table)
        return _TableLayout(
            table.schema, (table.divided_by,) if table.divided_by else ()
        )

    def _is_scattered(self, layout: _TableLayout) -> bool:
        write_ids = {
            path.partition("/")[0]
            for _, path in layout.partitions
            if path.startswith(WRITE)
        }
        if len(write_ids) < MAX_SMALL_WRITES:
            return False
        return get_input_bytes(layout.rows(self._store.spark)) <= SMALL_TABLE_BYTES

    def _add(self, table: Table, base_layout: _TableLayout, df: DataFrame) -> None:
        """Write `df` as new partitions on top of `base_layout`, with one key range per file.

        Updates mostly affect recent ids, so later batches leave most key ranges untouched.
        """
        folder = self._new_folder(table)
        partition_columns = [*base_layout.partitioned_by, KEY_RANGE]
        partitioned_df = _repartition_by_key_range(
            df, base_layout.partitioned_by, table.key
        )
        if _TOMBSTONE_COLUMN in partitioned_df.columns:
            partitioned_df = _apply_tombstones(partitioned_df, table.key)
        sorted_df = partitioned_df.sortWithinPartitions(*partition_columns, *table.key)
        writer = parquet_writer(sorted_df).option(
            "maxRecordsPerFile", MAX_ROWS_PER_FILE
        )
        writer.parquet(folder.uri, "append", partition_columns)
        self._enter(table, base_layout, folder)

    def _new_folder(self, table: Table) -> TemporaryFolder:
        self._claim(table)
        folder = TemporaryFolder(self._store.spark, f"{self._root(table)}/{self._name}")
        self._staging.append(folder)
        return folder

    def _enter(
        self, table: Table, base_layout: _TableLayout, staging_folder: Folder
    ) -> None:
        new_partitions = {
            (self._root(table), f"{self._name}/{path}")
            for path in staging_folder.partitions()
        }
        self._layouts[table.name] = replace(
            base_layout, partitions=base_layout.partitions | new_partitions
        )

    def _root(self, table: Table) -> str:
        return f"{self._store.folder.uri}/data/{table.name}"


def _repartition_by_key_range(
    df: DataFrame, partition_columns: Sequence[str], key_columns: Sequence[str]
) -> DataFrame:
    """Repartition the rows for writing and add their `KEY_RANGE` id.

    Data that fits in one file skips range sampling: it gets range 0 and at most one task per
    output directory.
    """
    if (num_files := _get_target_file_count(df)) > 1:
        range_id = F.expr(f"spark_partition_id() div {FILES_PER_RANGE}")
        return df.repartitionByRange(
            num_files, *partition_columns, *key_columns
        ).withColumn(KEY_RANGE, range_id)
    num_tasks = get_shuffle_partitions(df.sparkSession)
    partitioned_df = (
        df.repartition(num_tasks, *partition_columns)
        if partition_columns
        else df.coalesce(1)
    )
    return partitioned_df.withColumn(KEY_RANGE, F.lit(0))


def _apply_tombstones(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return all new rows, plus the existing rows whose key has no tombstone."""
    has_tombstone = (
        f"max({_TOMBSTONE_COLUMN}) OVER (PARTITION BY {', '.join(key_columns)})"
    )
    flagged_df = df.withColumn(
        _TOMBSTONE_COLUMN,
        F.expr(f"{_TOMBSTONE_COLUMN} IS NOT NULL AND {has_tombstone}"),
    )
    return flagged_df.where(f"NOT {_TOMBSTONE_COLUMN}").drop(_TOMBSTONE_COLUMN)


def _get_target_file_count(df: DataFrame) -> int:
    """Return a file count that caps file size and uses all tasks unless files get too small."""
    input_bytes = get_input_bytes(df)
    num_tasks = get_shuffle_partitions(df.sparkSession)
    if input_bytes >= _UNKNOWN_BYTES:
        return num_tasks
    return max(
        1 + input_bytes // MOST_FILE_BYTES,
        min(num_tasks, 1 + input_bytes // LEAST_FILE_BYTES),
    )


def _get_manifest_path(version: int) -> str:
    return f"_published/{version:010d}.json"
