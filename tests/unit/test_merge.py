import pytest

from almoner.operators.keys import assign_consecutive_keys, resolve_keys
from almoner.operators.merge import detect_fact_changes, match_members
from tests.support import make_df, collect_sorted_rows


@pytest.fixture
def dimension(spark):
    members = [(5, 100, "same"), (9, 200, "twice"), (7, 200, "old"), (8, 300, None)]
    return make_df(spark, "sk long, id long, name string", members)


def test_members_keep_surrogate_keys_and_nulls_overwrite_values(spark, dimension):
    incoming_df = make_df(
        spark, "id long, name string", [(100, "same"), (200, None), (300, None)]
    )
    matched_df = match_members(dimension, incoming_df, "id", "sk", ["name"])
    assert collect_sorted_rows(matched_df, "sk", "action") == [
        (5, "unchanged"),
        (7, "updated"),
        (8, "unchanged"),
    ]


def test_new_keys_are_unique_above_floor_and_independent_of_partitioning(
    spark, dimension
):
    def compute_key_stats(num_partitions: int):
        incoming_df = spark.range(
            1000, 201_000, numPartitions=num_partitions
        ).selectExpr("id", "'' name")
        matched_df = match_members(
            dimension, incoming_df, "id", "sk", ["name"], key_floor=50
        )
        fingerprint = "bit_xor(xxhash64(id, sk))"
        return matched_df.selectExpr(
            "min(sk)", "count(DISTINCT sk)", fingerprint
        ).first()

    min_key, distinct_count, _ = compute_key_stats(1)
    assert min_key > 50 and distinct_count == 200_000
    assert compute_key_stats(1) == compute_key_stats(7)


def test_stale_version_does_not_update_member(spark):
    existing_df = make_df(
        spark, "sk long, id long, revision int", [(1, 1, 5), (2, 2, 5)]
    )
    incoming_df = make_df(spark, "id long, revision int", [(1, 4), (2, 6)])
    matched_df = match_members(
        existing_df, incoming_df, "id", "sk", ["revision"], version="revision"
    )
    assert collect_sorted_rows(matched_df, "id", "action") == [
        (1, "unchanged"),
        (2, "updated"),
    ]


def test_consecutive_keys_start_after_max_existing_key(spark, as_if_large, dimension):
    incoming_df = make_df(spark, "id long", [(n,) for n in (300, 50, -7, 50, 999)])
    new_keys_df = assign_consecutive_keys(incoming_df, dimension, "id", "sk")
    assert collect_sorted_rows(new_keys_df) == [(-7, 10), (50, 11), (999, 12)]
    unknown_member_df = make_df(spark, "sk long, id long", [(-1, 50)])
    assert collect_sorted_rows(
        assign_consecutive_keys(incoming_df, unknown_member_df, "id", "sk"), "sk"
    ) == [(1,), (2,), (3,)]


def test_resolve_keys_does_not_drop_or_duplicate_rows(spark, dimension):
    df = make_df(spark, "n int, id long", enumerate([200, None, 404]))
    resolved_df = resolve_keys(df, dimension, "id", "sk", spread_by="n")
    assert collect_sorted_rows(resolved_df, "n", "sk") == [(0, 7), (1, -1), (2, -1)]


def test_detect_fact_changes_ignores_no_op_and_stale_rows(spark):
    schema_ddl = "id string, revision int, amount int"
    existing_ids = [
        "same",
        "tied",
        "newer",
        "stale",
        "invalid",
        "stale and invalid",
        "untouched",
    ]
    incoming_rows = [
        ("same", 2, 10),
        ("tied", 2, 11),
        ("newer", 3, 10),
        ("stale", 1, 11),
        ("invalid", 3, None),
        ("stale and invalid", 1, None),
        ("new", 1, 10),
        ("new and invalid", 1, None),
    ]
    facts_df = make_df(
        spark, schema_ddl, [(fact_id, 2, 10) for fact_id in existing_ids]
    )
    changes_df = detect_fact_changes(
        facts_df,
        make_df(spark, schema_ddl, incoming_rows),
        "id",
        "revision",
        "amount > 0",
    )
    assert dict(collect_sorted_rows(changes_df, "id", "action")) == {
        "tied": "updated",
        "newer": "updated",
        "invalid": "removed",
        "new": "inserted",
    }
