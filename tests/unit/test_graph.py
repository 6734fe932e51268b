import random
from collections import defaultdict

from almoner.operators.graph import (
    connected_components,
    follow_pointers,
    build_shared_token_edges,
)
from tests.support import make_df, collect_sorted_rows


def test_follow_pointers_resolves_long_chains_and_detects_cycles(spark):
    pointers = {n: n + 1 for n in range(700)} | {700: None}
    pointers |= {n: n + 1 for n in range(1000, 1100)} | {1100: 1050}
    pointers |= {n: n + 1 for n in range(2000, 2020)} | {3000: 3000, 3001: None}

    def traverse(node):
        for hops in range(len(pointers)):
            if node not in pointers:
                return "dangling", None, None
            if pointers[node] is None:
                return "resolved", node, hops
            node = pointers[node]
        return "cycle", None, None

    result_df = follow_pointers(
        make_df(spark, "id long, next long", pointers.items()), "id", "next"
    )
    assert collect_sorted_rows(result_df) == [
        (node, *traverse(node)) for node in sorted(pointers)
    ]


def test_connected_components_match_reference_implementation(spark, as_if_large):
    rng = random.Random(0)
    chain = [(n, n + 1) for n in range(300)]
    star = [(1500, n) for n in range(1000, 1200)]
    random_edges = [tuple(rng.sample(range(-400, 0), 2)) for _ in range(200)]
    edges = chain + star + random_edges + random_edges[:20]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))

    actual = defaultdict(set)
    for node, label in collect_sorted_rows(
        connected_components(make_df(spark, "a long, b long", edges))
    ):
        actual[label].add(node)
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, component_by_node.values())
    )


def test_shared_token_edges_form_star_instead_of_all_pairs(spark):
    shared_rows = [(n, "shared") for n in range(99)]
    tokens_df = make_df(spark, "id long, token string", [(500, "own"), *shared_rows])
    assert collect_sorted_rows(build_shared_token_edges(tokens_df, "id", "token")) == [
        (n, 0) for n in range(1, 99)
    ]
