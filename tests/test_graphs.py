from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest

from tests.support import (
    to_multiset,
    frame,
    largest_partition_share,
    physical_plan,
    session_settings,
)
from twinsite.operators import graphs
from twinsite.operators.graphs import AncestorTraversal, find_connected_components


@pytest.fixture(scope="module")
def parents() -> dict[int, int | None]:
    """Build a parent map: a long chain, a dangling chain and cycles of four lengths, with random branches."""
    rng = Random(3)
    unused_ids = iter(rng.sample(range(-400, 400), 800))
    parent_by_node = {}
    for length, end in [
        (70, None),
        (5, 1000),
        (1, "cycle"),
        (2, "cycle"),
        (8, "cycle"),
        (21, "cycle"),
    ]:
        nodes = [next(unused_ids) for _ in range(length)]
        parent_by_node |= zip(nodes, [*nodes[1:], nodes[0] if end == "cycle" else end])
    for _ in range(150):
        parent_by_node[next(unused_ids)] = rng.choice(list(parent_by_node))
    return parent_by_node


@pytest.fixture(scope="module")
def walks(spark, parents) -> AncestorTraversal:
    return AncestorTraversal(
        frame(spark, "node bigint, parent bigint", parents.items())
    )


def walk_ancestors(node, parents):
    """Return the node and its distinct ancestors. An acyclic path ends with None or a node missing from `parents`."""
    path = [node]
    while path[-1] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def test_traversal_resolves_root_nodes(walks, parents):
    def expected_end(path):
        return (
            (None, None, False)
            if path[-1] in parents
            else (path[-2], len(path) - 2, path[-1] is not None)
        )

    assert to_multiset(walks.ends()) == to_multiset(
        (node, *expected_end(walk_ancestors(node, parents))) for node in parents
    )


def test_cycle_detection_returns_only_cycle_members(walks, parents):
    cycles = [
        path
        for node in parents
        if parents.get((path := walk_ancestors(node, parents))[-1]) == node
    ]
    assert to_multiset(walks.cycles()) == to_multiset(
        (cycle[0], min(cycle), cycle.index(min(cycle))) for cycle in cycles
    )


def test_descendants_are_counted_once_even_in_cycles(spark, walks, parents):
    tagged_nodes = [(node, "any") for node in parents] + [
        (node, "few") for node in Random(4).sample(list(parents), 30)
    ]
    distances_by_key = defaultdict(list)
    for node, tag in tagged_nodes:
        for distance, ancestor in enumerate(walk_ancestors(node, parents)):
            if distance and ancestor is not None:
                distances_by_key[ancestor, tag].append(distance)
    counts_df = walks.count_descendants(
        frame(spark, "node bigint, tag string", tagged_nodes)
    ).filter("descendants > 0")
    assert to_multiset(counts_df) == to_multiset(
        (*key, len(distances), max(distances))
        for key, distances in distances_by_key.items()
    )


def test_connected_components_are_labeled_by_minimum_node(spark):
    rng = Random(5)
    nodes = rng.sample(range(200), 200)
    edges = list(zip(nodes[:40], nodes[1:41]))
    edges += [(rng.choice(nodes[50:]), rng.choice(nodes[50:])) for _ in range(110)]
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    result = find_connected_components(
        frame(spark, "node int", zip(nodes)), frame(spark, "one int, other int", edges)
    )
    assert to_multiset(result) == to_multiset(
        (node, min(component)) for node, component in components.items()
    )


def test_skew_join_splits_high_degree_node_across_tasks(spark):
    # Half of all nodes are children of node 0. The AQE skew join thresholds are scaled down to fit this input.
    edges_df = spark.range(60_000, numPartitions=16).selectExpr(
        "id AS node", "if(id % 2 = 1, 0L, NULL) AS parent"
    )
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with session_settings(spark, settings):
        first_pass = AncestorTraversal(edges_df)._passes[0]
        labels_df = edges_df.selectExpr("node", "coalesce(parent, node) AS leader")
        steps = graphs._extend_walks(first_pass), graphs._replace_with_root(
            labels_df, "leader", labels_df.toDF("node", "root")
        )
        for step in steps:
            step.toArrow()
            assert "skew=true" in physical_plan(step)
            assert largest_partition_share(step) < 0.25
