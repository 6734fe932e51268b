"""Test the tables that jobs write to their target, and that reruns are idempotent."""

from pathlib import Path

import pytest

from almoner.jobs import curation, loads, modelling
from almoner.jobs.loads import stages
from almoner.jobs.modelling.upserts import MONTHLY_SUMMARY, correct_facts_and_summary
from almoner.plans.star import read_facts_with_natural_keys
from almoner.sources import open_store
from almoner.tables import AUDIT, CURATION, FACTS, PEOPLE, RELEASED_RECORDS
from tests.odd_tables import generate_edge_case_tables
from tests.support import collect_sorted_rows, write_tables


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=3)
    )


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def test_routes_each_record_to_one_destination(spark, source, target):
    routed_df = loads.route_curation(spark, source, target)
    store = open_store(spark, target)
    accepted = collect_sorted_rows(
        store.read(stages.ACCEPTED_RECORDS), "aid_id", "'accepted'"
    )
    curated = collect_sorted_rows(store.read(CURATION), "aid_id", "reason")
    in_scope_df = routed_df.where("outcome <> 'out_of_scope'")
    assert sorted(accepted + curated) == collect_sorted_rows(
        in_scope_df, "aid_id", "outcome"
    )
    assert collect_sorted_rows(store.read(AUDIT), "out_of_scope") == [
        (routed_df.count() - in_scope_df.count(),)
    ]


def test_transform_stage_writes_dimension_members_for_every_fact(spark, source, target):
    loads.transform_stage(spark, source, target)
    store = open_store(spark, target)
    for dimension in (stages.CONFORMED_PEOPLE, stages.CONFORMED_PLACES):
        referenced_keys = set(
            collect_sorted_rows(store.read(stages.CONFORMED_FACTS), *dimension.key)
        )
        assert collect_sorted_rows(store.read(dimension), *dimension.key) == sorted(
            referenced_keys
        )


def test_bulk_load_overwrites_table_and_partitions_by_year(spark, source, target):
    first_run_rows = collect_sorted_rows(loads.bulk_load(spark, source, target))
    second_run_df = loads.bulk_load(spark, source, target)
    assert collect_sorted_rows(second_run_df) == first_run_rows
    files = collect_sorted_rows(
        second_run_df.where("grant_year = 2024"), "input_file_name()"
    )
    assert files and all("/grant_year=2024/" in name for (name,) in files)


@pytest.mark.parametrize("upsert", [modelling.upsert_dimension, modelling.upsert_fact])
def test_upsert_is_idempotent(spark, source, target, upsert):
    first_run_df = upsert(spark, source, target=target)
    second_run_df = upsert(spark, source, mart=target, batch_id="merge-2")
    assert set(collect_sorted_rows(second_run_df, "action")) == {("unchanged",)}
    assert collect_sorted_rows(
        second_run_df.drop("action", "old_sk")
    ) == collect_sorted_rows(first_run_df.drop("action", "old_sk"))


def test_load_stage_rerun_writes_no_facts_or_people(spark, source, target):
    loads.load_stage(spark, source, target=target)
    mart = open_store(spark, target)
    (_, first_batch_id), (_, second_batch_id) = collect_sorted_rows(
        mart.read(AUDIT), "started_at", "batch_id"
    )
    for table in (FACTS, PEOPLE):
        batch_ids = {
            batch_id
            for (batch_id,) in collect_sorted_rows(mart.read(table), "batch_id")
        }
        assert first_batch_id in batch_ids and second_batch_id not in batch_ids
    assert len(list(Path(target).glob("data/mart_aid/*"))) == 1


def test_retry_backoff_starts_at_zero_and_increases(spark, source):
    attempts_df = loads.retry_after_failure(spark, source)
    attempts = collect_sorted_rows(attempts_df, "batch_no", "attempt", "wait_seconds")
    first_delay, second_delay, retry_delay, last_retry_delay = (
        delay for *_, delay in attempts
    )
    assert first_delay == second_delay == 0 < retry_delay < last_retry_delay


def test_inserted_members_get_surrogate_keys_above_existing_max(spark, source):
    merged_df = modelling.upsert_dimension(spark, source)
    new_keys = collect_sorted_rows(merged_df.where("action = 'inserted'"), "person_sk")
    assert len(set(new_keys)) == len(new_keys)
    assert min(new_keys) > max(
        collect_sorted_rows(open_store(spark, source).read(PEOPLE), "person_sk")
    )


def test_corrections_are_applied_to_summary_once(spark, source, target):
    refreshed_df = modelling.refresh_monthly_summary(spark, source, target=target)
    mart = open_store(spark, target)
    correct_facts_and_summary(open_store(spark, source), mart)
    assert collect_sorted_rows(mart.read(MONTHLY_SUMMARY)) == collect_sorted_rows(
        refreshed_df, *MONTHLY_SUMMARY.columns
    )


def test_restated_facts_are_moved_dropped_or_curated(spark, source, target):
    restatements_df = modelling.restate_moved_beneficiaries(
        spark, source, target=target
    )
    original_mart = open_store(spark, source)
    mart = open_store(spark, target)
    expected_localities = dict(
        collect_sorted_rows(
            read_facts_with_natural_keys(original_mart), "aid_id", "locality_id"
        )
    )
    for aid_id, action, locality_id in collect_sorted_rows(
        restatements_df, "aid_id", "action", "new_locality_id"
    ):
        expected_localities[aid_id] = locality_id
        if action != "move":
            del expected_localities[aid_id]
    assert collect_sorted_rows(
        read_facts_with_natural_keys(mart), "aid_id", "locality_id"
    ) == list(expected_localities.items())
    curated = collect_sorted_rows(restatements_df.where("action = 'curate'"), "aid_id")
    assert curated and collect_sorted_rows(mart.read(CURATION), "aid_id") == curated
    assert modelling.restate_moved_beneficiaries(spark, source, mart=target).isEmpty()


def test_member_deduplication_preserves_fact_values_and_natural_keys(
    spark, source, target
):
    def collect_facts_without_surrogate_keys(location: str) -> list:
        facts_df = read_facts_with_natural_keys(open_store(spark, location))
        return collect_sorted_rows(facts_df.drop("person_sk", "place_sk"))

    assert not modelling.repair_duplicate_members(spark, source, target).isEmpty()
    assert collect_facts_without_surrogate_keys(
        target
    ) == collect_facts_without_surrogate_keys(source)
    assert modelling.repair_duplicate_members(spark, target).isEmpty()


def test_no_record_is_released_twice(spark, source, target):
    first_run_df = curation.reprocess_curated_records(spark, source, target)
    second_run_df = curation.reprocess_curated_records(spark, source, target)
    assert collect_sorted_rows(second_run_df) == collect_sorted_rows(
        first_run_df.where("outcome NOT IN ('released', 'out_of_scope')")
    )
    released = collect_sorted_rows(
        first_run_df.where("outcome = 'released'"), "aid_id", "locality_id"
    )
    assert released == collect_sorted_rows(
        open_store(spark, target).read(RELEASED_RECORDS), "aid_id", "locality_id"
    )
    assert released


def test_copy_does_not_overwrite_existing_mart(spark, source):
    facts_before = collect_sorted_rows(open_store(spark, source).read(FACTS))
    with pytest.raises(FileExistsError):
        modelling.upsert_fact(spark, source, target=source)
    assert collect_sorted_rows(open_store(spark, source).read(FACTS)) == facts_before
