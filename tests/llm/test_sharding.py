import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from almoner.llm import queries
from almoner.llm.sharding import assign_shards, jump_hash, rows_to_move, write_shards
from tests.llm.corpora import (
    make_documents,
    make_numbered_documents,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted_rows


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard = next_shard = 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(assignments: list[tuple[int, int]]) -> None:
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (s, slot) for s in sorted(sizes) for slot in range(sizes[s])
    ]


def test_jump_hash_matches_published_algorithm(spark):
    rng = random.Random(5)
    shard_counts = [1, 2, 3, 40, 41, 1000, 100_000]
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(2000)),
    ]
    actual = make_df(spark, "key long", zip(keys)).select(
        "key",
        *(
            jump_hash(F.col("key"), count).alias(f"of_{count}")
            for count in shard_counts
        ),
    )
    expected = [
        (key, *(reference_jump_hash(key, count) for count in shard_counts))
        for key in keys
    ]
    assert collect_sorted_rows(actual) == sorted(expected)


def test_adding_shards_moves_proportional_share_to_new_shards_only(spark):
    moved = collect_sorted_rows(
        rows_to_move(spark.range(20_000), "id", 40, 50), "grown_shard"
    )
    assert len(moved) == pytest.approx(20_000 / 5, rel=0.05)
    assert {shard for (shard,) in moved} == set(range(40, 50))


def test_sample_corpus_is_distributed_across_all_shards(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    texts = dict(
        collect_sorted_rows(
            queries.read_table(spark, data_dir), "doc_id", "encode(text, 'utf-8')"
        )
    )
    rows = queries.document_shards(spark, data_dir).collect()
    assert_contiguous_slots([(row.shard, row.slot) for row in rows])
    assert {row.shard for row in rows} == set(range(40)) and len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        assert (row.size, row.text_crc32) == (len(text) + 16, zlib.crc32(text))
        assert row.grown_shard in (row.shard, 40)


def test_slots_are_contiguous_under_key_skew_and_independent_of_partitioning(
    spark, as_if_large
):
    df = spark.range(900).selectExpr("if(id % 3 = 0, 0, id) AS key", "id % 2 AS value")
    sharded = collect_sorted_rows(assign_shards(df, "key", 7))
    assert_contiguous_slots([row[2:] for row in sharded])
    assert sharded == collect_sorted_rows(assign_shards(df.repartition(5), "key", 7))


def test_write_shards_partitions_output_by_shard(spark, tmp_path):
    docs = make_numbered_documents(spark, map(str, range(50)))
    path = str(tmp_path / "shards")
    write_shards(docs, "doc_id", 3, path)
    columns = ("doc_id", "text", "shard")
    written = collect_sorted_rows(spark.read.parquet(path), *columns)
    assert written == collect_sorted_rows(assign_shards(docs, "doc_id", 3), *columns)


def test_edge_case_rows(spark):
    rows = make_edge_case_rows()
    sharded = assign_shards(
        with_clashing_columns(make_documents(spark, rows)), "doc_id", 4
    )
    actual = collect_sorted_rows(sharded, "doc_id", "shard", "slot", "row[1]")
    assert len(actual) == len(rows) and {row[3] for row in actual} == {"row"}
    assert len({row[:2] for row in actual}) == len({row[0] for row in rows})
    assert_contiguous_slots([row[1:3] for row in actual])


def test_empty_input(spark):
    assert assign_shards(make_numbered_documents(spark, []), "doc_id", 4).isEmpty()
