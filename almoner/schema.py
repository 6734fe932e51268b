"""Table definitions: the schema contracts enforced on reads, on writes and between stages."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from almoner.errors import SchemaError

MONEY_SCALE = 4


@dataclass(frozen=True)
class Table:
    """A table's name, column types and key.

    A missing ``optional`` table is read as empty, as mart tables are before their first load.
    Any other missing table is an error. ``divided_by`` names a partition column: each value is
    stored in its own folder so that it can be read independently.

    String columns listed in ``money`` may also be stored as decimals with a scale of up to four,
    and are cast to strings on read. ``day_folders`` maps a timestamp column to its date partition
    column, enabling partition pruning for time windows when the table is partitioned that way.
    """

    name: str
    types: dict[str, DataType]
    key: tuple[str, ...]
    optional: bool = False
    divided_by: str | None = None
    money: tuple[str, ...] = ()
    day_folders: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.types.items()]
        )

    def only(self, *columns: str) -> Table:
        """Return a copy of this definition with only the key and the given columns."""
        return replace(
            self, types={name: self.types[name] for name in (*self.key, *columns)}
        )

    def without(self, *columns: str) -> Table:
        """Return a copy of this definition without the given non-key columns."""
        return self.only(*(name for name in self.types if name not in columns))

    def check(self, schema: StructType) -> None:
        """Validate `schema`, raising a `SchemaError` that lists all missing or mistyped columns."""
        actual_types = {
            column.name.lower(): column.dataType.simpleString() for column in schema
        }
        decimal_money_columns = self._exact_money(schema)
        errors = []
        for name, dtype in self.types.items():
            if name not in actual_types:
                errors.append(f"column {name} is missing")
            elif (
                actual_types[name] != dtype.simpleString()
                and name not in decimal_money_columns
            ):
                errors.append(
                    f"column {name} is {actual_types[name]}, not {dtype.simpleString()}"
                )
        if errors:
            raise SchemaError(
                f"{self.name} breaks its declared schema: {'; '.join(errors)}"
            )

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate the schema of `df` and select the declared columns in order."""
        self.check(df.schema)
        for name in self._exact_money(df.schema):
            df = df.withColumn(name, df[name].cast("string"))
        return df if df.columns == self.columns else df.selectExpr(*self.columns)

    def arrow(self, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
        """Convert a few rows to an Arrow table with the declared schema. Missing columns are null."""
        return pa.Table.from_pylist(
            [dict(row) for row in rows], to_arrow_schema(self.schema)
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the declared schema."""
        null_exprs = [
            f"CAST(NULL AS {dtype.simpleString()}) {name}"
            for name, dtype in self.types.items()
        ]
        return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")

    def _exact_money(self, schema: StructType) -> list[str]:
        decimal_columns = (
            column for column in schema if isinstance(column.dataType, DecimalType)
        )
        valid_names = {
            column.name.lower()
            for column in decimal_columns
            if column.dataType.scale <= MONEY_SCALE
        }
        return [
            name for name in self.money if name in valid_names and name in self.types
        ]
