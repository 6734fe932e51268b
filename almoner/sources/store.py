"""Storage interfaces that jobs use to read and write source and mart tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from almoner.errors import SchemaError
from almoner.schema import Table
from almoner.sources.span import Span


@dataclass(frozen=True)
class Throttle:
    """Load limits for a store: concurrent tasks and rows per page.

    `connections` defaults to 8 for a database and to half of the executor cores for a folder.
    """

    connections: int | None = None
    page_rows: int = 500_000

    def __post_init__(self) -> None:
        if self.page_rows < 1 or (
            self.connections is not None and self.connections < 1
        ):
            raise ValueError("connections and page_rows must be positive")


class Transaction(ABC):
    """An atomic set of changes to multiple tables.

    Rows are validated against the table schema and staged immediately. Each table can be changed
    once, and different tables may be staged from different threads.
    """

    def __init__(self) -> None:
        self._changed: set[str] = set()

    @abstractmethod
    def write(
        self, table: Table, df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Delete the existing rows whose key is in `replacing`, and append `df`."""

    def remove(self, table: Table, keys_df: DataFrame) -> None:
        """Delete the existing rows whose key is in `keys_df`."""
        self.write(table, table.empty(keys_df.sparkSession), replacing=keys_df)

    @abstractmethod
    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Replace the table's contents with `df`."""

    @abstractmethod
    def log(self, table: Table, row: Mapping[str, Any]) -> None:
        """Append a single row without starting a Spark job. Omitted columns are null."""

    @abstractmethod
    def commit(self) -> None:
        """Publish all staged changes."""

    @abstractmethod
    def close(self) -> None:
        """Clean up staged data that was not committed."""

    def _claim(self, table: Table) -> None:
        if table.name in self._changed:
            raise ValueError(f"{table.name} was already changed in this transaction")
        self._changed.add(table.name)


class Store(ABC):
    """A set of tables that are read with their declared schemas and written in transactions."""

    spark: SparkSession
    # Whether reads eagerly copy rows out of the store, so later filters are not pushed down.
    fetches_rows = False

    @abstractmethod
    def has(self, table: Table) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def stored_schema(self, table: Table) -> StructType:
        """Return the full schema of an existing table."""

    def is_small(self, table: Table) -> bool:
        """Return whether the table is known to be too small for pruning to be worth a job."""
        return not self.has(table)

    @abstractmethod
    def _read(self, table: Table, span: Span | None) -> DataFrame:
        """Read an existing table."""

    @abstractmethod
    def greatest(self, table: Table, span: Span) -> Any:
        """Return the maximum value of the span's column within the span, or None."""

    @abstractmethod
    def refresh(self) -> None:
        """Pick up changes committed by other writers."""

    @abstractmethod
    def _begin(self) -> Transaction:
        """Start a transaction."""

    def read(self, table: Table, span: Span | None = None) -> DataFrame:
        """Read the declared columns. Raise `SchemaError` if any is missing or of the wrong type."""
        if self.has(table):
            return self._read(table, span)
        self.check(table)
        return table.empty(self.spark)

    def read_for(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read a superset of the rows matching `keys_df`, which has a single integer column."""
        return self.read(table)

    def check(self, *tables: Table) -> None:
        """Raise `SchemaError` unless every table can be read with its declared schema."""
        for table in tables:
            if self.has(table):
                table.check(self.stored_schema(table))
            elif not table.optional:
                raise SchemaError(f"table {table.name} does not exist")

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes on success. Uncommitted writes are not visible to reads.

        Raises `ConcurrentWriteError` if another writer has committed since the last `refresh`.
        """
        transaction = self._begin()
        try:
            yield transaction
            transaction.commit()
        except Exception:
            transaction.close()
            raise
        transaction.close()
