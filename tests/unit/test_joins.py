import random

import pytest
from almoner.operators.joins import join_as_of, join_groups, lookup, orphans
from almoner.operators.skew import SALT_COLUMN, HotKeys, add_salt
from tests.support import make_df, collect_sorted_rows

KEYS = [1] * 40 + [None] * 20 + list(range(2, 30))


@pytest.fixture
def skewed(spark):
    return make_df(spark, "id long, k long", enumerate(KEYS))


@pytest.fixture
def table(spark):
    return make_df(
        spark,
        "k long, v long",
        [(1, 0), (None, 0), *((k, 10 * k) for k in range(1, 20))],
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_unsalted_join(as_if_large, skewed, table, how):
    salted_df = lookup(skewed, table, "k", how, spread_by="id")
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed.join(table, "k", how)
    )


def test_only_hot_keys_are_salted_and_replicated(as_if_large, skewed, table):
    hot_keys = HotKeys(skewed, "k").values
    assert hot_keys == [1, None]
    salted_df, replicated_df = add_salt(skewed, table, "k", hot_keys, "id")
    assert len(set(collect_sorted_rows(salted_df.where("k = 1"), SALT_COLUMN))) > 10
    assert len(set(collect_sorted_rows(salted_df.where("k IS NULL"), SALT_COLUMN))) > 5
    assert collect_sorted_rows(replicated_df.where("k = 2"), SALT_COLUMN) == [(0,)]


def test_lookup_distributes_skewed_key_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    skewed_df = spark.range(300_000).selectExpr("id", "if(id < 100000, 0, id) AS k")
    joined_df = lookup(skewed_df, spark.range(300_000).toDF("k"), "k", spread_by="id")
    partition_counts_df = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(collect_sorted_rows(partition_counts_df, "count")) < (75_000,)


def test_small_lookup_table_skips_hot_key_detection(spark, skewed, table):
    invalid_hot_keys = HotKeys(skewed, "no_such_column")
    assert (
        lookup(skewed, table, "k", "semi", spread_by="id", hot=invalid_hot_keys).count()
        == 58
    )


def test_null_keys_match_in_group_joins_but_count_as_orphans(skewed, table):
    assert join_groups(skewed, table, ["k"]).where("k IS NULL").count() == 20
    assert orphans(skewed, table, "k", spread_by="id").count() == 20 + 10


def test_as_of_join_matches_brute_force(spark, as_if_large):
    rng = random.Random(0)
    times = [None, *range(12)]
    events = [(n, key, rng.choice(times)) for n, key in enumerate(KEYS * 2)]
    versions = [(key, rng.choice(times), n, f"v{n}") for n, key in enumerate(KEYS)]
    result_df = join_as_of(
        make_df(spark, "id long, k long, t int", events),
        make_df(spark, "k long, since int, version int, payload string", versions * 2),
        "k",
        at="t",
        since="since",
        version="version",
        spread_by="id",
    )

    def get_version_as_of(key, time):
        candidates = (
            v for v in versions if None not in (key, time, v[1]) and v[0] == key
        )
        return max((v[2:] for v in candidates if v[1] <= time), default=(None, None))

    assert collect_sorted_rows(result_df, "id", "version", "payload") == [
        (n, *get_version_as_of(k, t)) for n, k, t in events
    ]
