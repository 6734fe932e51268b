"""Tables in a relational database, accessed over JDBC.

Spark commits each partition of a JDBC write independently. To make writes atomic, executors load
staging tables, whose rows are then copied to the target tables in a single database transaction.
"""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructType

from almoner.errors import ConcurrentWriteError, TransientError
from almoner.schema import Table
from almoner.scratch import materialize, materialize_with_metrics
from almoner.sources.jdbc import Connection, connect
from almoner.sources.paging import (
    HistogramBucket,
    build_page_predicates,
    compute_page_boundaries,
)
from almoner.sources.span import Span
from almoner.sources.store import Store, Throttle, Transaction

logger = logging.getLogger(__name__)

DEFAULT_OPTIONS = {
    "preferTimestampNTZ": "true",
    "fetchsize": "10000",
    "batchsize": "10000",
}
# One row per committed transaction. Its primary key lets only one concurrent writer commit.
VERSIONS_TABLE = "published_versions"
DEFAULT_CONNECTIONS = 8
MAX_STAGING_ATTEMPTS = 20
# Up to this many keys are looked up by value, in IN lists short enough for every database.
MAX_LOOKUP_KEYS = 100_000
KEYS_PER_PAGE = 1000
_STAGED_PART_COLUMN = "staged_part"


class DatabaseStore(Store):
    """A store backed by the database at `url`.

    `options` are Spark JDBC options, such as ``user``, ``password`` or ``customSchema``.
    A lock serializes transfers, so the throttle also holds across concurrent jobs.
    """

    fetches_rows = True

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        throttle: Throttle | None = None,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        throttle = throttle or Throttle()
        self.connections = throttle.connections or DEFAULT_CONNECTIONS
        self.page_rows = throttle.page_rows
        self._url = url
        self._options = {**DEFAULT_OPTIONS, **(options or {})}
        self._turn = threading.Lock()
        with self.connect() as connection:
            self._quote_mark = connection.quote_mark()
        self.version = 0
        self.refresh()

    def refresh(self) -> None:
        with self.connect() as connection:
            if connection.has_table(VERSIONS_TABLE):
                [(self.version,)] = connection.integers(
                    f"SELECT MAX(version_no) FROM {VERSIONS_TABLE}"
                )

    def connect(self) -> AbstractContextManager[Connection]:
        return connect(self.spark, self._url, self._options)

    def has(self, table: Table) -> bool:
        with self.connect() as connection:
            return connection.has_table(table.name)

    def stored_schema(self, table: Table) -> StructType:
        return self._scan(table.name).schema

    def greatest(self, table: Table, span: Span) -> Any:
        column = self.column_names(table.only(span.column))[span.column]
        query = f"SELECT MAX({column}) AS top_value FROM {table.name}"
        return self._scan(f"({query} WHERE {span.jdbc_sql(column)}) spanned").first()[0]

    def column_names(self, table: Table) -> dict[str, str]:
        """Validate the table's schema and map its declared columns to their quoted database names."""
        schema = self.stored_schema(table)
        table.check(schema)
        stored_names = {name.lower(): name for name in schema.names}
        return {name: self.quote(stored_names[name]) for name in table.columns}

    def quote(self, column: str) -> str:
        return f"{self._quote_mark}{column}{self._quote_mark}"

    def pages(self, table: Table, span: Span | None = None) -> list[str]:
        """Return one SQL predicate per page. A table with a non-integer key is a single page."""
        quoted_names = self.column_names(table)
        span_predicate = span.jdbc_sql(quoted_names[span.column]) if span else "1 = 1"
        if table.types[table.key[0]].simpleString() not in ("int", "bigint"):
            return [span_predicate]
        key = quoted_names[table.key[0]]
        from_clause = f"FROM {table.name} WHERE {span_predicate}"
        with self.connect() as connection:

            def fetch_histogram(
                bucket: HistogramBucket, width: int
            ) -> list[HistogramBucket]:
                bucket_query = f"""
                    SELECT {key} AS k, FLOOR({key} / {width} - ({bucket.first // width})) AS cell
                    {from_clause} AND {key} BETWEEN {bucket.first} AND {bucket.last}"""
                count_query = f"SELECT MIN(k), MAX(k), COUNT(*) FROM ({bucket_query}) numbered GROUP BY cell"
                return [
                    HistogramBucket(*row) for row in connection.integers(count_query)
                ]

            [key_stats] = connection.integers(
                f"SELECT MIN({key}), MAX({key}), COUNT({key}) {from_clause}"
            )
            boundaries = compute_page_boundaries(
                HistogramBucket(*key_stats), fetch_histogram, self.page_rows
            )
        return [
            f"{span_predicate} AND {predicate}"
            for predicate in build_page_predicates(key, boundaries)
        ]

    def insert(self, table_name: str, df: DataFrame) -> None:
        """Append rows in parallel, outside any transaction, creating the table if it is missing."""
        with self._turn:
            df.coalesce(self.connections).write.jdbc(
                self._url, table_name, "append", self._options
            )

    def read_for(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Fetch rows by key, falling back to a min-to-max range scan if there are too many keys."""
        if not self.has(table):
            return self.read(table)
        with self.connect() as connection:
            [(row_count,)] = connection.integers(f"SELECT COUNT(*) FROM {table.name}")
        max_keys = min(MAX_LOOKUP_KEYS, max(row_count // 4, KEYS_PER_PAGE))
        keys = sorted(key for (key,) in keys_df.dropna().distinct().take(max_keys + 1))
        [key_column] = keys_df.columns
        if len(keys) > max_keys:
            bounds = keys_df.selectExpr(
                f"min({key_column})", f"max({key_column})"
            ).first()
            return self.read(table, Span.between(key_column, *bounds))
        quoted_column = self.column_names(table)[key_column]
        chunks = (
            keys[offset : offset + KEYS_PER_PAGE]
            for offset in range(0, len(keys), KEYS_PER_PAGE)
        )
        predicates = [
            f"{quoted_column} IN ({', '.join(f'{key:d}' for key in chunk)})"
            for chunk in chunks
        ]
        with self._turn:
            return self._fetch(table, predicates or ["1 = 0"])

    def _read(self, table: Table, span: Span | None) -> DataFrame:
        with self._turn:
            return self._fetch(table, self.pages(table, span))

    def _fetch(self, table: Table, predicates: Sequence[str]) -> DataFrame:
        """Fetch and materialize the pages, so that all downstream steps see the same rows."""
        df = self._scan(table.name, list(predicates))
        projected_df = df.selectExpr(*(f"{name} AS {name}" for name in table.columns))
        return materialize(table.conform(projected_df).coalesce(self.connections))

    def _scan(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        return self.spark.read.jdbc(
            self._url, relation, predicates=predicates, properties=self._options
        )

    def _begin(self) -> Transaction:
        with self.connect() as connection:
            if not connection.has_table(VERSIONS_TABLE):
                connection.execute(
                    f"CREATE TABLE {VERSIONS_TABLE} (version_no INTEGER PRIMARY KEY)"
                )
        return _DatabaseTransaction(self)


class _DatabaseTransaction(Transaction):
    def __init__(self, store: DatabaseStore):
        super().__init__()
        self._store = store
        self._version = store.version
        self._staging_tables: list[str] = []
        self._statements: list[str] = []

    def write(
        self, table: Table, df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        quoted_names = self._open(table)
        if replacing is not None:
            keys_table = self._stage(replacing.select(*table.key).distinct())
            self._create_index(keys_table, table.key)
            join_condition = " AND ".join(
                f"k.{self._store.quote(name)} = {table.name}.{quoted_names[name]}"
                for name in table.key
            )
            self._statements.append(
                f"DELETE FROM {table.name} WHERE EXISTS (SELECT 1 FROM {keys_table} k WHERE {join_condition})"
            )
        self._insert(table, quoted_names, df)

    def overwrite(self, table: Table, df: DataFrame) -> None:
        if self._store.has(table):
            self._add_integer_columns(table)
        quoted_names = self._open(table)
        self._statements.append(f"DELETE FROM {table.name}")
        self._insert(table, quoted_names, df)

    def log(self, table: Table, row: Mapping[str, Any]) -> None:
        self.write(
            table, self._store.spark.createDataFrame(table.arrow([row]), table.schema)
        )

    def commit(self) -> None:
        if not self._statements:
            return
        with self._store.connect() as connection:
            try:
                connection.execute(
                    f"INSERT INTO {VERSIONS_TABLE} VALUES ({self._version + 1})"
                )
            except Py4JJavaError as error:
                # SQLSTATE class 23 is a constraint violation, in this case a duplicate primary key.
                if str(error.java_exception.getSQLState()).startswith("23"):
                    raise ConcurrentWriteError(
                        "another writer has published to the mart"
                    ) from error
                raise
            for statement in self._statements:
                connection.execute(statement)
        self._store.version = self._version + 1

    def close(self) -> None:
        for staging_table in self._staging_tables:
            try:
                with self._store.connect() as connection:
                    connection.execute(f"DROP TABLE {staging_table}")
            except Py4JJavaError:
                logger.warning("could not drop the staging table %s", staging_table)

    def _open(self, table: Table) -> dict[str, str]:
        """Create the table if needed. Readers treat missing and empty tables the same way."""
        self._claim(table)
        if not self._store.has(table):
            self._store.insert(table.name, table.empty(self._store.spark))
            if all(table.types[name].simpleString() != "string" for name in table.key):
                self._create_index(table.name, table.key)
        return self._store.column_names(table)

    def _add_integer_columns(self, table: Table) -> None:
        """Add missing integer columns, such as the date key. They stay null until the commit."""
        stored_names = {name.lower() for name in self._store.stored_schema(table).names}
        with self._store.connect() as connection:
            for name, dtype in table.types.items():
                if name not in stored_names and dtype == IntegerType():
                    column = self._store.quote(name)
                    connection.execute(f"ALTER TABLE {table.name} ADD {column} INTEGER")

    def _insert(
        self, table: Table, quoted_names: Mapping[str, str], df: DataFrame
    ) -> None:
        staging_table = self._stage(table.conform(df))
        columns = ", ".join(self._store.quote(name) for name in quoted_names)
        self._statements.append(
            f"INSERT INTO {table.name} ({', '.join(quoted_names.values())}) SELECT {columns} FROM {staging_table}"
        )

    def _stage(self, df: DataFrame) -> str:
        """Write each row exactly once to a new staging table and return the table's name."""
        staging_table = f"staging_{uuid.uuid4().hex[:16]}"
        self._staging_tables.append(staging_table)
        with_partition_id_df = df.selectExpr(
            "*", f"spark_partition_id() AS {_STAGED_PART_COLUMN}"
        )
        df, metrics = materialize_with_metrics(with_partition_id_df, total="count(*)")
        pending_df = df
        for _ in range(MAX_STAGING_ATTEMPTS):
            self._store.insert(staging_table, pending_df)
            with self._store.connect() as connection:
                [(written_count,)] = connection.integers(
                    f"SELECT COUNT(*) FROM {staging_table}"
                )
            if written_count == metrics["total"]:
                return staging_table
            pending_df = self._take_back_doubled(staging_table, df)
        raise TransientError("retried tasks kept doubling rows in the staging table")

    def _take_back_doubled(self, staging_table: str, df: DataFrame) -> DataFrame:
        """Delete staged partitions that contain duplicates and return their rows for rewriting.

        Spark retries a task that is lost just after committing, which duplicates its rows.
        """
        partition_column = self._store.quote(_STAGED_PART_COLUMN)
        expected_counts = dict(df.groupBy(_STAGED_PART_COLUMN).count().collect())
        with self._store.connect() as connection:
            staged_counts = connection.integers(
                f"SELECT {partition_column}, COUNT(*) FROM {staging_table} GROUP BY {partition_column}"
            )
            duplicated_ids = ", ".join(
                str(partition_id)
                for partition_id, count in staged_counts
                if count != expected_counts[partition_id]
            )
            connection.execute(
                f"DELETE FROM {staging_table} WHERE {partition_column} IN ({duplicated_ids})"
            )
        return df.where(f"{_STAGED_PART_COLUMN} IN ({duplicated_ids})")

    def _create_index(self, table_name: str, key_columns: tuple[str, ...]) -> None:
        columns = ", ".join(self._store.quote(column) for column in key_columns)
        with self._store.connect() as connection:
            connection.execute(
                f"CREATE INDEX {table_name}_key ON {table_name} ({columns})"
            )
