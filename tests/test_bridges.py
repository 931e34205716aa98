"""Bridge detection matches a brute-force search that removes each edge in turn, regardless of partitioning."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from datalathe.operators.graph import bridges as module
from datalathe.operators.graph import components, forests
from datalathe.operators.graph.bridges import bridges
from datalathe.operators.graph.structure import Graph
from datalathe.plans import networks
from datalathe.runtime import session_settings
from tests.helpers import assert_rows
from tests.test_graphs import KITE_EDGES, build_adjacency, load_sample_network, search

EDGE_SCHEMA = "network STRING, src LONG, dst LONG"


def brute_force_bridges(adjacency: dict[int, set[int]]) -> list[tuple]:
    edges, smaller_side_sizes, component_ids = (
        [(a, b) for a in adjacency for b in adjacency[a] if a < b],
        {},
        {},
    )
    for a, b in edges:
        # An edge cannot be a bridge if its endpoints share a neighbour.
        if not adjacency[a] & adjacency[b]:
            subgraph = adjacency | {a: adjacency[a] - {b}, b: adjacency[b] - {a}}
            if b not in (reachable := search(subgraph, a)[0]):
                smaller_side_sizes[a, b] = smaller_side_sizes[b, a] = min(
                    len(reachable), len(search(subgraph, b)[0])
                )
    subgraph = {
        a: {b for b in neighbors if (a, b) not in smaller_side_sizes}
        for a, neighbors in adjacency.items()
    }
    for vertex in sorted(subgraph):
        if vertex not in component_ids:
            component_ids |= dict.fromkeys(search(subgraph, vertex)[0], vertex)
    return [
        (
            a,
            b,
            (a, b) in smaller_side_sizes,
            smaller_side_sizes.get((a, b), 0),
            component_ids[a],
            component_ids[b],
        )
        for a, b in edges
    ]


@given(st.lists(st.tuples(st.integers(0, 24), st.integers(0, 24)), max_size=40))
def test_local_spanning_forest_covers_each_component_using_graph_edges(edges):
    src, dst = np.array(edges + [edge[::-1] for edge in edges], int).reshape(-1, 2).T
    parents = forests.spanning_forest(25, src, dst)
    adjacency = build_adjacency(edges)
    subtree_sizes = forests.subtree_sums(parents, np.ones(25, int))
    for vertex, neighbors in adjacency.items():
        reachable = search(adjacency, vertex)[0]
        assert (
            subtree_sizes[vertex] == len(reachable)
            if vertex == min(reachable)
            else parents[vertex] in neighbors
        )


def test_long_cycles_and_paths_across_multiple_contraction_rounds(
    spark, table, as_if_large, monkeypatch, caplog
):
    monkeypatch.setattr(components, "MIN_EDGES_PER_TASK", 100)
    monkeypatch.setattr(forests, "BATCHES_PER_MERGE", 2)
    rng = random.Random(0)
    vertex_ids = rng.sample(range(-5000, 5000), 500)
    graphs = {
        "lasso": [*zip(vertex_ids, vertex_ids[1:]), (vertex_ids[0], vertex_ids[300])],
        "sparse": [(rng.randrange(200), rng.randrange(200)) for _ in range(190)],
        "kite": KITE_EDGES,
    }
    edges_df = table(
        [(name, *edge) for name, edges in graphs.items() for edge in edges], EDGE_SCHEMA
    )
    caplog.set_level("INFO", forests.logger.name)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}
    ):
        rows = bridges(Graph.simplify(edges_df, ["network"])).collect()
    assert sum(record.name == forests.logger.name for record in caplog.records) >= 3
    assert_rows(
        rows,
        [
            (name, *row)
            for name in graphs
            for row in brute_force_bridges(build_adjacency(graphs[name]))
        ],
    )


def test_retries_after_hash_collision(table, monkeypatch):
    attempts = []
    original_balanced_edges = module._balanced_edges

    def force_collision_on_first_attempt(*args):
        attempts.append(args)
        monkeypatch.setattr(module, "CHARGE_BITS", 1 if len(attempts) == 1 else 41)
        return original_balanced_edges(*args)

    monkeypatch.setattr(module, "_balanced_edges", force_collision_on_first_attempt)
    edges = [(vertex, vertex + step) for vertex in range(40) for step in (1, 2)] + [
        (0, -1)
    ]
    result_df = bridges(Graph.simplify(table(edges, "src LONG, dst LONG")))
    assert len(attempts) == 2
    assert_rows(result_df, brute_force_bridges(build_adjacency(edges)))


def test_sample_networks(spark, small_tables):
    names = ("friends", "power")
    expected = [
        (name, *row)
        for name in names
        for row in brute_force_bridges(load_sample_network(small_tables, name))
    ]
    assert_rows(networks.network_bridges(spark, small_tables), expected)


def test_ignores_self_loops(table):
    assert (
        bridges(
            Graph.simplify(table([("a", 1, 1)], EDGE_SCHEMA), ["network"])
        ).collect()
        == []
    )
