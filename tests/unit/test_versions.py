import random

import pytest

from almoner.operators.versions import (
    flag_current,
    get_latest_records,
    get_latest_with_counts,
    build_scd2_history,
)
from tests.support import make_df, collect_sorted_rows


@pytest.fixture
def revisions(spark):
    rows = [
        (1, -1, "old"),
        (1, 63, "mid"),
        (1, 64, None),
        (1, 64, None),
        (2, 1, "only"),
    ]
    return make_df(spark, "k int, revision int, v string", rows)


def test_latest_record_is_returned_intact_including_nulls(revisions):
    assert collect_sorted_rows(get_latest_records(revisions, "k")) == [
        (1, 64, None),
        (2, 1, "only"),
    ]


def test_distinct_versions_and_total_rows_are_counted_separately(revisions):
    result_df = get_latest_with_counts(revisions, "k")
    assert collect_sorted_rows(result_df) == [(1, 64, None, 3, 4), (2, 1, "only", 1, 1)]


def test_flag_current_deduplicates_versions_and_flags_latest(revisions):
    flags = collect_sorted_rows(flag_current(revisions, "k"), "revision", "is_current")
    assert flags == [(-1, False), (1, True), (63, False), (64, True)]


def test_scd2_periods_never_end_before_they_start(spark):
    rows = [
        (1, 1, "a", None),
        (1, 2, "a", 50),
        (1, 3, None, 40),
        (1, 4, None, 60),
        (1, 5, "a", 70),
    ]
    history_df = make_df(spark, "k int, revision int, v string, t int", rows)
    assert collect_sorted_rows(build_scd2_history(history_df, "k", ["v"], "t")) == [
        (1, 1, "a", None, 50, False),
        (1, 3, None, 50, 70, False),
        (1, 5, "a", 70, None, True),
    ]


def test_scd2_periods_are_independent_of_chunk_size(spark, monkeypatch):
    rng = random.Random(0)
    rows = [
        (
            key,
            revision,
            rng.choice(["a"] * 8 + ["b", None]),
            rng.choice([None, rng.randrange(99)]),
        )
        for key in range(3)
        for revision in rng.sample(range(-100, 100), 80)
    ]
    history_df = make_df(spark, "k int, revision int, v string, t int", rows * 2)
    expected = collect_sorted_rows(build_scd2_history(history_df, "k", ["v"], "t"))
    monkeypatch.setattr("almoner.operators.versions.CHUNK_BITS", 3)
    assert (
        collect_sorted_rows(build_scd2_history(history_df, "k", ["v"], "t")) == expected
    )
