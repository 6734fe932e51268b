import random
from hashlib import sha256

from almoner.llm import exact_dedup, queries
from almoner.llm.exact_dedup import (
    ENTRY_BYTES,
    ContentTable,
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from tests.llm.corpora import (
    collect_by_id,
    run_reference_sql,
    make_documents,
    make_numbered_documents,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def test_hash_collisions_do_not_merge_distinct_contents():
    table = ContentTable(10 * ENTRY_BYTES)
    contents = [b"a", b"b", b"a", b"", b"b"]
    assert [table.label(7, content, n) for n, content in enumerate(contents)] == [
        0,
        1,
        0,
        3,
        1,
    ]


def test_full_table_rejects_new_entries_but_matches_existing_ones():
    table = ContentTable(1)
    contents = [b"long", b"", b"long"]
    assert [table.label(len(c), c, n) for n, c in enumerate(contents)] == [0, None, 0]


def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark):
    texts = ["ab", "a b", "a\nb", "a\u00a0b", "AB", None, "\t\x0b"]
    actual = collect_by_id(
        exact_duplicate_groups(make_numbered_documents(spark, texts))
    )
    assert [actual[n]["keep_id"] for n in range(7)] == [1, 1, 1, 3, 4, 6, 6]
    assert (
        actual[0]["text_sha256"] == sha256(b"ab").hexdigest()
        and actual[0]["group_size"] == 3
    )


def test_buckets_are_repartitioned_until_they_fit_in_memory(
    spark, as_if_large, monkeypatch
):
    bits_per_pass = []
    original_partition = exact_dedup._partition

    def underpartition_first_pass(pending_df, bits, capacity):
        bits_per_pass.append(bits if bits_per_pass else 1)
        return original_partition(pending_df, bits_per_pass[-1], capacity)

    monkeypatch.setattr(exact_dedup, "_partition", underpartition_first_pass)
    rng = random.Random(4)
    texts = [
        "hot" if n % 3 == 0 else f"{rng.randrange(200)}{' ' * (n % 4)}"
        for n in range(900)
    ]
    docs_df = make_numbered_documents(spark, texts)
    actual = collect_by_id(exact_duplicate_groups(docs_df, table_bytes=3 * ENTRY_BYTES))
    assert len(bits_per_pass) >= 3 and actual == run_reference_sql(
        "exact_duplicates", docs_df.toArrow()
    )


def test_sample_corpus_matches_reference_sql(spark, sample_data):
    folder = str(sample_data / "sf0.01")
    expected = run_reference_sql(
        "exact_duplicates", queries.read_table(spark, folder).toArrow()
    )
    assert collect_by_id(queries.exact_duplicates(spark, folder)) == expected


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    docs_df = with_clashing_columns(make_documents(spark, rows))
    actual = collect_sorted_rows(
        exact_duplicate_groups(docs_df), "doc_id", "keep_id", "group_size", "kept"
    )
    assert len(actual) == len(rows)
    assert [row for row in actual if row[0] == 3] == [(3, 3, 3, False)] * 2 + [
        (3, 3, 3, True)
    ]
    assert {(None, 32, 4, False), (32, 32, 4, True), (None, None, 1, True)} <= set(
        actual
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        row[:1] for row in actual if row[3]
    ]


def test_handles_empty_input(spark):
    docs_df = make_numbered_documents(spark, [])
    assert (
        exact_duplicate_groups(docs_df).isEmpty()
        and drop_exact_duplicates(docs_df).isEmpty()
    )
