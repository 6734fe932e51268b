"""Pointer jumping and connected components, in a logarithmic number of passes.

Each pass is materialized to shared storage, so losing an executor costs at most part of one pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.operators.joins import lookup
from almoner.operators.skew import HotKeys
from almoner.scratch import materialize, materialize_with_metrics

JUMPS_PER_PASS = 3


def follow_pointers(nodes_df: DataFrame, key: str, pointer: str) -> DataFrame:
    """Resolve each node's `pointer` chain, returning ``outcome``, ``root`` and ``hops``.

    A path is ``resolved`` if it ends at a node with a null pointer, ``dangling`` if it ends at a
    missing key, and a ``cycle`` if it never ends. Only resolved paths have a root and hops.
    """
    nodes_df = materialize(nodes_df.selectExpr(key, f"{pointer} AS target"))
    targets_df = nodes_df.selectExpr(f"{key} AS target", "target IS NULL AS is_root")
    paths_df = lookup(
        nodes_df.where("target IS NOT NULL"), targets_df, "target", spread_by=key
    ).selectExpr(
        key,
        "target",
        "1L AS hops",
        "CASE WHEN is_root THEN 'resolved' WHEN is_root IS NULL THEN 'dangling' END AS outcome",
    )

    # Each pass closes at least one finite path, so an unchanged count means only cycles remain.
    previous_open_count = None
    while True:
        paths_df, metrics = materialize_with_metrics(
            paths_df, still_open="count_if(outcome IS NULL)"
        )
        if metrics["still_open"] in (0, previous_open_count):
            break
        previous_open_count = metrics["still_open"]
        paths_df = _extend_paths(paths_df, key)

    roots_df = nodes_df.where("target IS NULL").selectExpr(
        key, "'resolved' AS outcome", f"{key} AS root", "0L AS hops"
    )
    return roots_df.unionByName(
        paths_df.selectExpr(
            key,
            "coalesce(outcome, 'cycle') AS outcome",
            "if(outcome = 'resolved', target, NULL) AS root",
            "if(outcome = 'resolved', hops, NULL) AS hops",
        )
    )


def _extend_paths(paths_df: DataFrame, key: str) -> DataFrame:
    """Extend each path with the path that starts at its target, `JUMPS_PER_PASS` times."""
    next_paths_df = paths_df.selectExpr(
        f"{key} AS target", "struct(target, hops, outcome) AS onward"
    )
    hot_keys = HotKeys(paths_df, "target")
    for _ in range(JUMPS_PER_PASS):
        paths_df = lookup(
            paths_df, next_paths_df, "target", spread_by=key, hot=hot_keys
        ).selectExpr(
            key,
            "coalesce(onward.target, target) AS target",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(outcome, onward.outcome) AS outcome",
        )
    return paths_df


def build_shared_token_edges(
    node_tokens_df: DataFrame, node: str, token: str
) -> DataFrame:
    """Connect nodes that share a token with a star of edges ``(a, b)``, at most one per row."""
    hubs_df = (
        node_tokens_df.groupBy(token)
        .agg(F.expr(f"min({node}) AS b"), F.expr(f"max({node}) AS _last"))
        .where("b < _last")
        .drop("_last")
    )
    edges_df = lookup(node_tokens_df, hubs_df, token, "inner", spread_by=node)
    return edges_df.selectExpr(f"{node} AS a", "b").where("a <> b")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with a ``component``: the id of one member.

    Each pass contracts nodes into nearby leaders and keeps the edges between different leaders, so
    the graph shrinks geometrically until no edges remain. Labels then propagate in reverse order.
    """
    leaders_by_pass = []
    edges_df = materialize(edges_df)
    while True:
        adjacency_df = edges_df.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        hot_keys = HotKeys(adjacency_df, "node")
        leaders_df = materialize(_choose_leaders(adjacency_df, hot_keys))
        leaders_by_pass.append(leaders_df)
        for endpoint, other in (("a", "b"), ("b", "a")):
            leader_map_df = leaders_df.selectExpr(
                f"node AS {endpoint}", f"leader AS leader_{endpoint}"
            )
            edges_df = lookup(
                edges_df, leader_map_df, endpoint, spread_by=other, hot=hot_keys
            )
        contracted_df = edges_df.where("leader_a <> leader_b").selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        edges_df, metrics = materialize_with_metrics(
            contracted_df.distinct(), edges="count(*)"
        )
        if not metrics["edges"]:
            break

    # Both sides of these joins are shuffled, so AQE handles the skew from a giant component.
    labels_df = leaders_by_pass.pop()
    for leaders_df in reversed(leaders_by_pass):
        final_labels_df = labels_df.selectExpr("node AS leader", "leader AS final")
        labels_df = leaders_df.join(final_labels_df, "leader", "left")
        labels_df = labels_df.selectExpr("node", "coalesce(final, leader) AS leader")
    return labels_df.withColumnRenamed("leader", "component")


def _choose_leaders(adjacency_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Choose each node's leader by following neighbors of decreasing hash for a few hops.

    Ids often increase along a chain, which would give one long path. Hashes give many short ones.
    """
    leaders_df = (
        adjacency_df.groupBy("node")
        .agg(F.expr("min_by(neighbour, xxhash64(neighbour)) AS lowest"))
        .selectExpr(
            "node", "if(xxhash64(lowest) < xxhash64(node), lowest, node) AS leader"
        )
    )
    next_hop_df = leaders_df.selectExpr("node AS leader", "leader AS onward")
    for _ in range(JUMPS_PER_PASS):
        leaders_df = lookup(
            leaders_df, next_hop_df, "leader", spread_by="node", hot=hot_keys
        )
        leaders_df = leaders_df.selectExpr("node", "onward AS leader")
    return leaders_df
