"""Tests that every entry point rejects schema mismatches with a clear error."""

from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from almoner import streaming
from almoner.errors import SchemaError
from almoner.files import parquet_schema
from almoner.jobs.quality import validate_contract
from almoner.plans.transform import transform
from almoner.sources import open_store
from almoner.tables import AID_RECORDS, DOUBLE, FACTS
from tests.support import make_record, collect_sorted_rows, write_small_source


@pytest.fixture
def source(spark, tmp_path):
    return open_store(spark, write_small_source(tmp_path / "source", [make_record(1)]))


def test_schema_error_lists_every_invalid_column(spark, tmp_path):
    invalid_table = replace(
        AID_RECORDS, types={**AID_RECORDS.without("note").types, "amount": DOUBLE}
    )
    pq.write_table(invalid_table.arrow([]), tmp_path / "aid_records.parquet")
    with pytest.raises(
        SchemaError, match="amount is double, not string; column note is missing"
    ):
        validate_contract(spark, str(tmp_path))


@pytest.mark.parametrize(
    "kind",
    [pa.timestamp("us"), pa.timestamp("us", "UTC"), pa.uint32(), pa.list_(pa.string())],
)
@pytest.mark.parametrize("legacy", [False, True])
def test_parquet_schema_matches_spark_inferred_schema(spark, tmp_path, kind, legacy):
    path = tmp_path / "table.parquet"
    arrow_table = pa.table({"x": pa.array([], kind)})
    pq.write_table(arrow_table, path, use_deprecated_int96_timestamps=legacy)
    assert parquet_schema(spark, f"file:{path}") == spark.read.parquet(str(path)).schema


def test_write_rejects_floating_point_amounts(spark, tmp_path):
    float_amount_df = replace(FACTS, types={**FACTS.types, "amount": DOUBLE}).empty(
        spark
    )
    with pytest.raises(SchemaError, match="amount is double"):
        with open_store(spark, tmp_path).transaction() as transaction:
            transaction.write(FACTS, float_amount_df)


@pytest.mark.parametrize("options", [None, {"customSchema": "amount STRING"}])
def test_jdbc_money_column_is_read_as_exact_string(spark, new_database, options):
    source = open_store(spark, new_database(), options=options)
    with source.connect() as connection:
        columns = "aid_id BIGINT, revision INTEGER, amount DECIMAL(19, 4)"
        connection.execute(f"CREATE TABLE aid_records ({columns})")
        connection.execute(
            "INSERT INTO aid_records VALUES (1, 1, 922337203685477.5807)"
        )
    assert collect_sorted_rows(source.read(AID_RECORDS.only("amount"))) == [
        (1, 1, "922337203685477.5807")
    ]


def test_stream_with_mismatched_schema_fails_to_start(spark, source, tmp_path):
    feed_df = streaming.read_feed(spark, str(tmp_path), FACTS)
    with pytest.raises(SchemaError, match="aid_label is missing"):
        streaming.load_mart(
            feed_df, source, streaming.Sink(source, str(tmp_path / "progress"))
        )
