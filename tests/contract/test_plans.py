"""Tests for query plan properties that matter at scale and are visible even on small inputs."""

import re

import pytest

from almoner.jobs import curation, modelling, quality, reports, staging
from almoner.plans.extract import Extent, extract
from almoner.plans.registry import Registry
from almoner.sources import open_store
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    make_record,
    collect_sorted_rows,
    write_small_source,
    write_tables,
)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def plan_of(spark, source, capsys):
    def explain_job(job, mode: str = "formatted") -> str:
        job(spark, source).explain(mode)
        return capsys.readouterr().out

    return explain_job


def test_cursor_filter_is_pushed_down_to_scan(plan_of):
    pushdown_pattern = (
        r"PushedFilters: .*GreaterThan\(updated_at.*LessThanOrEqual\(updated_at"
    )
    assert re.search(pushdown_pattern, plan_of(staging.extract_incremental))


def test_scans_prune_unused_columns_and_nested_fields(plan_of):
    assert "address:struct<place:string>," in plan_of(staging.source_scan)
    read_schemas = " ".join(
        re.findall("ReadSchema: .*", plan_of(reports.aid_by_locality_year))
    )
    assert "amount" in read_schemas and not re.search(
        "note|aid_label|full_name", read_schemas
    )


@pytest.mark.parametrize("job", [staging.flag_anomalies, reports.top_recipients])
def test_window_group_limit_is_applied_before_shuffle(plan_of, job):
    map_side_limit_pattern = r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial"
    assert re.search(map_side_limit_pattern, plan_of(job, "simple"))


def test_small_batch_filters_large_registry_before_shuffle(
    spark, tmp_path, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "100"})
    store = open_store(
        spark, write_small_source(tmp_path, [make_record(1, beneficiary_id=2)])
    )
    people_df = Registry(store, batch=Extent(extract(store))).people
    people_df.explain()
    assert re.search(
        "Exchange hashpartitioning.*LeftSemi", capsys.readouterr().out, re.DOTALL
    )
    assert collect_sorted_rows(people_df, "beneficiary_id") == [(2,)]


@pytest.mark.parametrize(
    "job",
    [
        curation.curation_backlog,
        curation.suggest_locality_by_name,
        curation.suggest_locality_by_position,
        modelling.assign_surrogate_keys,
        modelling.facts_as_of_grant,
        quality.check_mart_consistency,
        quality.stamp_batch,
        reports.rolling_coverage,
        reports.targeting_by_decile,
    ],
)
def test_large_tables_avoid_broadcasts_cartesian_joins_and_single_partition_sorts(
    as_if_large, plan_of, job
):
    single_partition_sort = r"Sort .*\n.*Exchange SinglePartition"
    assert not re.search(
        f"Broadcast|Cartesian|Python|{single_partition_sort}", plan_of(job, "simple")
    )
