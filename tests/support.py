"""Helpers for building test tables and comparing results against DuckDB."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from almoner import tables

ALL_TABLES = (
    tables.AID_RECORDS,
    tables.AID_DELETIONS,
    tables.BENEFICIARIES,
    tables.HOME_VISITS,
    tables.TOWN_ROLLS,
    tables.GEO_FIXES,
    tables.LOCALITIES,
    tables.CODE_MAP,
    tables.RUN_LOG,
    tables.FACTS,
    tables.PEOPLE,
    tables.PLACES,
)

# Three synthetic localities: two in the province and one outside.
TOWN, VILLAGE, ABROAD = 10, 11, 20
LOCALITY_ROWS = [
    {
        "locality_id": TOWN,
        "locality": "Town",
        "department": "North",
        "province": "Salta",
    },
    {
        "locality_id": VILLAGE,
        "locality": "Village",
        "department": "North",
        "province": " SALTA",
    },
    {
        "locality_id": ABROAD,
        "locality": "Abroad",
        "department": "East",
        "province": "Nueva Salta",
    },
]


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month)


def make_record(
    aid_id: int, revision: int = 1, changed: int | None = 1, **values
) -> dict:
    """Build a valid aid record, updated on day `changed` of January 2024."""
    defaults = {
        "beneficiary_id": 1,
        "aid_label": "alquiler",
        "amount": "100",
        "granted_on": date(2024, 1, 1),
        "updated_at": changed and day(changed),
        "arrived_at": day(changed or 1),
    }
    return {"aid_id": aid_id, "revision": revision, **defaults, **values}


def make_person(beneficiary_id: int, revision: int = 1, **values) -> dict:
    """Build a synthetic beneficiary record for a resident of the province."""
    defaults = {"full_name": "Ana Paz", "locality_id": TOWN, "raw_score": Decimal(100)}
    return {
        "beneficiary_id": beneficiary_id,
        "revision": revision,
        **defaults,
        **values,
    }


def write_tables(folder: Path, **rows: Iterable[Mapping]) -> str:
    """Write every table to the folder as Parquet; tables not given in `rows` are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            table.arrow(rows.get(table.name, [])), folder / f"{table.name}.parquet"
        )
    return str(folder)


def write_small_source(
    folder: Path, records: Iterable[Mapping], **overrides: Iterable[Mapping]
) -> str:
    """Write a source with beneficiaries 1 and 2 in the province, 3 outside and 4 with no locality."""
    locality_ids = {1: TOWN, 2: VILLAGE, 3: ABROAD, 4: None}
    defaults = {
        "beneficiaries": [
            make_person(n, locality_id=locality_id)
            for n, locality_id in locality_ids.items()
        ],
        "localities": LOCALITY_ROWS,
        "code_map": [
            {"code_set": "aid_type", "variant": "ALQUILER", "standard": "RENT"}
        ],
    }
    return write_tables(folder, aid_records=records, **{**defaults, **overrides})


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in ALL_TABLES:
        connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
            table.name
        )
    return connection


def assert_matches_sql(
    result: pa.Table, sql: str, folder: str, extra_columns=()
) -> None:
    """Assert the result matches the query's schema and rows; `extra_columns` need only be non-null."""
    expected = connect_duckdb(folder).sql(sql)
    actual = duckdb.connect().from_arrow(result.drop_columns(list(extra_columns)))
    assert actual.columns == expected.columns
    assert actual.types == expected.types
    for name in extra_columns:
        assert result[name].null_count == 0
    actual_rows = _sort_rows(actual.fetchall())
    expected_rows = _sort_rows(expected.fetchall())
    assert actual_rows == [tuple(map(_with_tolerance, row)) for row in expected_rows]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (v is not None, str(v) if isinstance(v, list | dict) else v) for v in row
        ]

    return sorted(rows, key=sort_key)


def _with_tolerance(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
