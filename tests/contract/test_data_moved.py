"""Tests that large jobs avoid unnecessary shuffles and storage. All test data is synthetic."""

import re
from datetime import date

import pytest

from almoner import files
from almoner.jobs import identity
from almoner.plans.extract import Extent, extract
from almoner.plans.registry import Registry
from almoner.plans.transform import transform
from almoner.sources import open_store
from almoner.tables import FACTS, PEOPLE
from tests.support import (
    make_df,
    make_person,
    make_record,
    collect_sorted_rows,
    write_small_source,
    write_tables,
)


@pytest.fixture
def stored_columns(monkeypatch):
    """Capture the column names of each intermediate table written."""
    column_sets = []

    def write_parquet_spy(df, *args):
        column_sets.append(set(df.columns))
        return files.write_parquet(df, *args)

    monkeypatch.setattr("almoner.scratch.write_parquet", write_parquet_spy)
    return column_sets


def test_linkage_keys_are_materialized_without_tokens(
    spark, tmp_path, as_if_large, stored_columns
):
    people = [
        make_person(n, birth_date=date(1950 + n, 1 + n, 1 + n)) for n in range(12)
    ]
    entries = [
        {
            "entry_id": n,
            "full_name": "Ana Paz",
            "born": "1953-04-04",
            "document_no": "77",
        }
        for n in range(12)
    ]
    people[3]["document_no"] = "77"
    source = write_tables(tmp_path, beneficiaries=people, town_rolls=entries)
    links_df = identity.link_town_rolls(spark, source)
    assert (
        collect_sorted_rows(links_df, "beneficiary_id", "decision")
        == [(3, "linked")] * 12
    )
    assert stored_columns and not any(
        {"key", "tokens"} <= columns for columns in stored_columns
    )


@pytest.fixture
def source(spark, tmp_path):
    records = [
        make_record(1, beneficiary_id=3),
        *[make_record(1, 2, changed=2)] * 2,
        make_record(2, aid_label=None),
        make_record(3, beneficiary_id=None, aid_label=" Alquiler"),
        make_record(4, changed=2, aid_label="other"),
    ]
    return open_store(spark, write_small_source(tmp_path / "source", records))


def test_large_registry_join_shuffles_only_keys(source, as_if_large, capsys):
    records_df = transform(extract(source), Registry(source))
    records_df.explain("formatted")
    shuffle_pattern = (
        r"Exchange\nInput (.*)\nArguments: hashpartitioning\(beneficiary_id"
    )
    shuffled_columns = " ".join(re.findall(shuffle_pattern, capsys.readouterr().out))
    assert "aid_id" in shuffled_columns and "amount" not in shuffled_columns
    expected = [
        (1, "accepted"),
        (2, "accepted"),
        (3, "orphan_beneficiary"),
        (4, "accepted"),
    ]
    assert collect_sorted_rows(records_df, "aid_id", "outcome") == expected


def test_large_batch_avoids_per_row_label_normalization(source, as_if_large, capsys):
    records_df = transform(extract(source), Registry(source))
    records_df.explain("formatted")
    assert "translate(" not in capsys.readouterr().out
    expected = [(1, "RENT"), (2, "UNKNOWN"), (3, "RENT"), (4, "UNKNOWN")]
    assert collect_sorted_rows(records_df, "aid_id", "aid_type") == expected


def test_upsert_shuffles_retained_rows_once(
    spark, tmp_path, as_if_large, monkeypatch, capsys
):
    def parquet_writer_with_explain(df):
        df.explain()
        return files.parquet_writer(df)

    mart = open_store(spark, tmp_path)
    table = PEOPLE.only("full_name")
    schema = "person_sk long, full_name string"
    keys = [(2,), (2,), (3,), (9,), (None,)]
    with mart.transaction() as transaction:
        transaction.write(
            table, make_df(spark, schema, [(None, "n"), (1, "a"), (2, "b"), (3, "c")])
        )
    monkeypatch.setattr(
        "almoner.sources.folder.parquet_writer", parquet_writer_with_explain
    )
    with mart.transaction() as transaction:
        replaced_keys_df = make_df(spark, "person_sk long", keys)
        transaction.write(
            table, make_df(spark, schema, [(2, "B"), (4, "d")]), replaced_keys_df
        )
    assert capsys.readouterr().out.count("Exchange") == 1
    assert collect_sorted_rows(mart.read(table)) == [
        (None, "n"),
        (1, "a"),
        (2, "B"),
        (4, "d"),
    ]


def test_materialized_batch_uses_zstd_compression(source):
    extent = Extent.stored(extract(source))
    assert collect_sorted_rows(extent.batch) == collect_sorted_rows(extract(source))
    assert {path.split(".")[-2] for path in extent.batch.inputFiles()} == {"zstd"}
