import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from almoner.llm import queries, simhash
from almoner.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    make_documents,
    make_numbered_documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted_rows


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "one TWO",
        "a b c d",
        "É é\u00a0x\x1cy z\x0bw",
        generate_text("bb", 70_000, 0),
    ],
    ids=len,
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode(), 3) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    "max_distance, part_rows", [(3, 256), (3, 4), (1, 256), (6, 16)]
)
def test_index_preserves_connected_components_without_false_edges(
    spark, monkeypatch, max_distance, part_rows
):
    monkeypatch.setattr(simhash, "PART_ROWS", part_rows)
    rng, fingerprints = random.Random(3), set()
    for size in [2] * 300 + [250]:
        centre = rng.getrandbits(64)
        for _ in range(size):
            flipped_bits = rng.sample(range(64), rng.randint(0, max_distance + 1))
            fingerprints.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    edges = collect_sorted_rows(
        link_fingerprints(
            make_df(spark, "fingerprint long", zip(fingerprints)), max_distance
        )
    )
    true_edges = {
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and hamming_distance(a, b) <= max_distance
    }
    assert set(edges) <= true_edges and reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, true_edges)


def test_sample_corpus_matches_brute_force(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    texts = collect_sorted_rows(queries.read_table(spark, data_dir), "doc_id", "text")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    expected = [
        (n, f"{fingerprints[n]:016x}", component_id)
        for n, component_id in reference_connected_components(
            fingerprints, edges
        ).items()
    ]
    assert collect_sorted_rows(queries.near_duplicates(spark, data_dir)) == sorted(
        expected
    )


def test_keeps_one_document_from_large_near_duplicate_cluster(spark, as_if_large):
    page = generate_text("aa", 5000, 1)
    texts = [
        generate_text("bb", 80, 2),
        *(f"{page} visitor {n}" for n in range(60)),
        *[page] * 40,
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(make_numbered_documents(spark, texts)), "doc_id"
    ) == [(0,), (1,)]


def test_edge_case_rows(spark):
    rows = make_edge_case_rows()
    docs = with_clashing_columns(make_documents(spark, rows))
    actual = collect_sorted_rows(near_duplicate_groups(docs), "doc_id", "component_id")
    assert len(actual) == len(rows) and actual.count((3, 3)) == 3
    assert {(31, 30), (32, 30), (None, 30), (None, None), (5, -(2**63))} <= set(actual)
    deduplicated = drop_near_duplicates(docs)
    ids = [doc_id for (doc_id,) in collect_sorted_rows(deduplicated, "doc_id")]
    assert deduplicated.columns == docs.columns
    assert ids == [None, -(2**63), *range(5), 4, *range(6, 20), 30, 33, 34, 2**63 - 1]


def test_empty_input(spark):
    assert drop_near_duplicates(make_numbered_documents(spark, [])).isEmpty()
