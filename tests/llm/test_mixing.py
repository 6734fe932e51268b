from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from almoner.llm import mixing, queries
from almoner.llm.cube import run_flight_phase, run_landing_phase
from almoner.llm.mixing import cycled_weights, mix_sources, plan_mix
from tests.llm.corpora import make_documents, make_edge_case_rows, with_clashing_columns
from tests.support import make_df, collect_sorted_rows


def reference_targets(
    sizes: dict, weights: dict, volume: float, max_copies: int
) -> dict:
    targets, remaining, uncapped = {}, volume * sum(sizes.values()), set(sizes)
    while uncapped:
        scale = remaining / sum(weights[source] for source in uncapped)
        capped = {s for s in uncapped if scale * weights[s] > max_copies * sizes[s]}
        if not capped:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= {source: max_copies * sizes[source] for source in capped}
        remaining -= sum(targets[source] for source in capped)
        uncapped -= capped
    return targets


def test_flight_phase_preserves_totals_and_leaves_at_most_two_undecided():
    rng = Random(0)
    sizes = [rng.choice([0, 7, 7, 7, 300, 9000]) for _ in range(500)]
    before = [rng.random() for _ in sizes]
    after = run_flight_phase(sizes, before, 2, rng)
    assert sum(0 < p < 1 for p in after) <= 2 and all(0 <= p <= 1 for p in after)
    assert sum(after) == pytest.approx(sum(before))
    assert np.dot(sizes, after) == pytest.approx(np.dot(sizes, before))


def test_flight_phase_preserves_inclusion_probabilities_in_expectation():
    sizes = [1, 2, 3, 50, 8, 8, 8, 21]
    probabilities = [0.1, 0.9, 0.5, 0.3, 0.3, 0.7, 0.2, 0.6]
    trials = [
        run_flight_phase(sizes, probabilities, 2, Random(seed)) for seed in range(6000)
    ]
    assert np.mean(trials, axis=0) == pytest.approx(probabilities, abs=0.025)


def test_landing_phase_selects_sample_closest_to_expected_size():
    assert run_landing_phase([10, 20, 70, 40, 5], [0.5, 0.5, 0.25, 0.75, 1.0]) == [
        0,
        1,
        0,
        1,
        1,
    ]
    assert run_landing_phase([3], [0.0]) == [0]


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"Z": 10, "a": 100, "b": 130, "é": 400, None: 60}
    docs = make_documents(
        spark, [(n, "w " * sizes[name], None, name) for n, name in enumerate(sizes)]
    )
    weights = cycled_weights(docs, (3, 1, 2))
    assert dict(collect_sorted_rows(weights)) == {
        "Z": 3,
        "a": 1,
        "b": 2,
        "é": 3,
        None: 1,
    }
    plan = plan_mix(docs, weights, volume=1.5, max_copies=2)
    expected = {"Z": 20, "a": 162.5, "b": 260, "é": 487.5, None: 120}
    assert dict(collect_sorted_rows(plan, "source", "target")) == pytest.approx(
        expected
    )


def test_excludes_unweighted_sources_and_respects_max_copies(spark):
    docs = make_documents(
        spark, [(n, "w w", None, source) for n, source in enumerate("aabc")]
    )
    weights = make_df(
        spark, "source string, weight int", [("a", 1), ("b", None), ("x", 5)]
    )
    plan = plan_mix(docs, weights, volume=9, max_copies=3)
    assert collect_sorted_rows(plan, "doc_id", "copies") == [
        (0, 3),
        (1, 3),
        (2, 0),
        (3, 0),
    ]


def test_skewed_source_is_balanced_across_blocks_regardless_of_partitioning(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 64)
    rng = Random(2)
    sources = ["cold", "hot", "hot"] * 1000
    rows = [
        (n, "w " * rng.randrange(200), None, source) for n, source in enumerate(sources)
    ]
    docs = make_documents(spark, rows)
    weights = make_df(
        spark, "source string, weight double", [("hot", 1.0), ("cold", 1.0)]
    )
    plan = plan_mix(docs, weights, volume=0.9, max_copies=2)
    totals = plan.groupBy("source", "target", "source_size").agg(
        {"*": "count", "copies": "sum"}
    )
    for row in totals.collect():
        assert (
            abs(row["sum(copies)"] - row["count(1)"] * row.target / row.source_size) < 1
        )
    sampled_sizes = (
        plan.selectExpr("source", "target", "size * copies")
        .groupBy("source", "target")
        .sum()
    )
    assert all(abs(row[-1] - row.target) < 100 for row in sampled_sizes.collect())
    repartitioned_plan = plan_mix(
        make_documents(spark, rows[::-1]).repartition(5),
        weights,
        volume=0.9,
        max_copies=2,
    )
    assert collect_sorted_rows(repartitioned_plan) == collect_sorted_rows(plan)


def test_sample_corpus_mix_is_close_to_targets(spark, sample_data):
    rows = queries.source_mix(spark, str(sample_data / "sf0.01")).collect()
    sizes = defaultdict(int)
    sampled_sizes = defaultdict(int)
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted(sizes))}
    targets = reference_targets(sizes, weights, 1.5, 2)
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert sampled_sizes == pytest.approx(targets, rel=0.05)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)


def test_edge_case_rows(spark):
    rows = make_edge_case_rows()
    docs = with_clashing_columns(make_documents(spark, rows))
    weights = cycled_weights(docs, (3, 1, 2))
    plan = collect_sorted_rows(
        plan_mix(docs, weights, volume=1.5, max_copies=2), "doc_id", "copies"
    )
    mixed = mix_sources(docs, weights, volume=1.5, max_copies=2)
    assert len(plan) == len(rows) and mixed.columns == docs.columns
    planned_copies = Counter(doc_id for doc_id, copies in plan for _ in range(copies))
    assert (
        Counter(doc_id for (doc_id,) in collect_sorted_rows(mixed, "doc_id"))
        == planned_copies
    )


def test_empty_input(spark):
    docs = make_documents(spark, [])
    assert mix_sources(
        docs, cycled_weights(docs, (1,)), volume=1, max_copies=1
    ).isEmpty()
