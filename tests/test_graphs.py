import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from datalathe.operators.graph import components, messages, tiles
from datalathe.operators.graph.betweenness import betweenness
from datalathe.operators.graph.components import connected_components
from datalathe.operators.graph.distances import diameter_bounds, distance_histogram
from datalathe.operators.graph.pagerank import pagerank
from datalathe.operators.graph.structure import Graph, index_adjacency_lists
from datalathe.plans import networks
from datalathe.runtime import session_settings
from tests.helpers import assert_rows, read_pandas

# A hub with a path to a 4-cycle (two shortest paths across it), a duplicate edge, a self-loop and an isolated edge.
KITE_EDGES = [
    *((0, leaf) for leaf in range(1, 9)),
    (8, 9),
    (9, 10),
    (9, 11),
    (10, 12),
    (11, 12),
    (1, 0),
    (3, 3),
    (-5, 40),
]


def build_adjacency(edges) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for a, b in edges:
        if a != b:
            adjacency[a].add(b)
            adjacency[b].add(a)
    return dict(adjacency)


def search(adjacency, source) -> tuple[dict[int, int], Counter]:
    """Return the distance and shortest-path count for each reachable vertex, in breadth-first order."""
    distances = {source: 0}
    path_counts = Counter({source: 1})
    queue = [source]
    for vertex in queue:
        for neighbor in adjacency[vertex]:
            if neighbor not in distances:
                distances[neighbor] = distances[vertex] + 1
                queue.append(neighbor)
            if distances[neighbor] == distances[vertex] + 1:
                path_counts[neighbor] += path_counts[vertex]
    return distances, path_counts


def exact_pagerank(adjacency) -> dict[int, float]:
    vertex_index = {vertex: i for i, vertex in enumerate(adjacency)}
    matrix = np.eye(len(vertex_index))
    for vertex, neighbors in adjacency.items():
        matrix[
            [vertex_index[neighbor] for neighbor in neighbors], vertex_index[vertex]
        ] -= 0.85 / len(neighbors)
    return dict(
        zip(
            vertex_index,
            np.linalg.solve(
                matrix, np.full(len(vertex_index), 0.15 / len(vertex_index))
            ),
        )
    )


def exact_betweenness(adjacency) -> dict[tuple[int, int], float]:
    scores = Counter({(vertex, vertex): 0.0 for vertex in adjacency})
    for source in adjacency:
        (distances, path_counts), dependencies = search(adjacency, source), Counter()
        for vertex in reversed(list(distances)[1:]):
            scores[vertex, vertex] += dependencies[vertex]
            for parent in (
                neighbor
                for neighbor in adjacency[vertex]
                if distances[neighbor] < distances[vertex]
            ):
                flow = (
                    path_counts[parent]
                    / path_counts[vertex]
                    * (1 + dependencies[vertex])
                )
                dependencies[parent] += flow
                scores[min(vertex, parent), max(vertex, parent)] += flow
    return {
        endpoints: score / (len(adjacency) * (len(adjacency) - 1))
        for endpoints, score in scores.items()
    }


def count_pair_distances(adjacency) -> Counter:
    return Counter(
        d
        for source in adjacency
        for target, d in search(adjacency, source)[0].items()
        if source < target
    )


def load_sample_network(data_dir: str, name: str) -> dict[int, set[int]]:
    edges = read_pandas(data_dir, "network_edges").query("network == @name")
    return build_adjacency(zip(edges.src.tolist(), edges.dst.tolist()))


@pytest.fixture
def graph(table):
    return lambda edges: Graph.simplify(table(edges, "src BIGINT, dst BIGINT"))


@pytest.fixture(params=["small", "large"])
def any_size(request, monkeypatch):
    """Run a test with default settings, then with sharded high-degree vertices and no full-table broadcasts."""
    if request.param == "large":
        monkeypatch.setattr(messages, "NEIGHBORS_PER_SHARD", 2)
        request.getfixturevalue("as_if_large")


def test_pagerank_matches_exact_solution(graph, any_size):
    ranks = {row.vertex: row.pagerank for row in pagerank(graph(KITE_EDGES)).collect()}
    assert ranks == pytest.approx(exact_pagerank(build_adjacency(KITE_EDGES)), rel=1e-6)


def test_pagerank_is_computed_per_network(spark, small_tables):
    rows = networks.network_pagerank(spark, small_tables).collect()
    for name in ("friends", "power"):
        adjacency, network_rows = load_sample_network(small_tables, name), [
            row for row in rows if row.network == name
        ]
        assert {row.vertex: row.pagerank for row in network_rows} == pytest.approx(
            exact_pagerank(adjacency), rel=1e-6
        )
        assert all(row.degree == len(adjacency[row.vertex]) for row in network_rows)


def test_connected_components_of_long_path_with_random_ids(graph, any_size):
    path = random.Random(0).sample(range(100, 1100), 1000)
    expected = [(vertex, 100, 1000, True) for vertex in path]
    expected += [(vertex, 0, 13, False) for vertex in range(13)] + [
        (-5, -5, 2, False),
        (40, -5, 2, False),
    ]
    assert_rows(
        connected_components(graph([*zip(path, path[1:]), *KITE_EDGES])), expected
    )


def test_connected_components_are_computed_per_network_with_small_merge_batches(
    spark, table, monkeypatch
):
    monkeypatch.setattr(components, "BATCHES_PER_MERGE", 2)
    rng, rows, expected = random.Random(1), [], []
    for network in "ab":
        edges = [(f"v{rng.randrange(80)}", f"v{rng.randrange(80)}") for _ in range(50)]
        edges += [("hub", f"v{leaf}") for leaf in range(60, 100)]
        rows += [(network, *edge) for edge in edges]
        reachable = {
            vertex: search(build_adjacency(edges), vertex)[0]
            for vertex in build_adjacency(edges)
        }
        expected += [
            (network, vertex, min(members), len(members), "hub" in members)
            for vertex, members in reachable.items()
        ]
    graph = Graph.simplify(
        table(rows, "network STRING, src STRING, dst STRING"), by=["network"]
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        assert_rows(connected_components(graph), expected)


def test_small_components_have_exact_betweenness(graph, any_size):
    exact = exact_betweenness(build_adjacency(KITE_EDGES))
    expected = [
        ("vertex" if a == b else "edge", a, b, score) for (a, b), score in exact.items()
    ]
    assert_rows(betweenness(graph(KITE_EDGES)), expected)


def test_betweenness_on_small_graph_joins_one_row_per_vertex_per_bfs_level(
    graph, caplog
):
    with caplog.at_level("INFO", betweenness.__module__):
        betweenness(graph([(vertex, (vertex + 1) % 5) for vertex in range(5)]))
    rows_and_distances = [
        record.args
        for record in caplog.records
        if record.name == betweenness.__module__
    ]
    assert rows_and_distances == [(5, 1), (5, 2)]


def test_betweenness_with_string_ids_and_bfs_spanning_multiple_jobs(table):
    edges = [(f"v{n:02}", f"v{(n + 1) % 16:02}") for n in range(16)] + [("v00", "w")]
    result_df = betweenness(Graph.simplify(table(edges, "src STRING, dst STRING")))
    assert_rows(
        result_df.drop("kind"),
        [
            (*endpoints, score)
            for endpoints, score in exact_betweenness(build_adjacency(edges)).items()
        ],
    )


def test_sampled_betweenness_approximates_exact_scores(spark, medium_tables):
    adjacency = load_sample_network(medium_tables, "power")
    exact = exact_betweenness(adjacency)
    estimate = {
        (a, b): score
        for _, a, b, score in networks.power_grid_betweenness(
            spark, medium_tables
        ).collect()
    }
    assert estimate == pytest.approx(exact, abs=0.03)
    assert sum(estimate.values()) == pytest.approx(sum(exact.values()), rel=0.03)
    assert all(
        estimate[vertex, vertex] == 0
        for vertex, neighbors in adjacency.items()
        if len(neighbors) == 1
    )


def test_small_components_have_exact_distances(graph, any_size):
    exact = count_pair_distances(build_adjacency(KITE_EDGES))
    expected = [
        (distance, float(pair_count), np.log10(pair_count))
        for distance, pair_count in exact.items()
    ]
    assert_rows(distance_histogram(graph(KITE_EDGES)), expected)


def test_sampled_distance_histogram_approximates_counts_and_preserves_total(
    spark, medium_tables
):
    exact = count_pair_distances(load_sample_network(medium_tables, "friends"))
    estimate = {
        row.distance: row.pairs
        for row in networks.friend_distance_histogram(spark, medium_tables).collect()
    }
    assert estimate == pytest.approx(dict(exact), abs=0.02 * exact.total())
    assert sum(estimate.values()) == pytest.approx(exact.total())


def test_diameter_bounds_contain_exact_diameter(spark, medium_tables):
    rows = networks.network_diameter(spark, medium_tables).collect()
    assert sorted(row.network for row in rows) == ["friends", "power"]
    for row in rows:
        adjacency = load_sample_network(medium_tables, row.network)
        assert (
            row.vertex_a < row.vertex_b
            and search(adjacency, row.vertex_a)[0][row.vertex_b] == row.lower_bound
        )
        assert (
            3 * row.upper_bound // 4
            <= row.lower_bound
            <= max(count_pair_distances(adjacency))
            <= row.upper_bound
        )


def test_diameter_bounds_include_small_components(graph, any_size):
    star_edges = [(0, leaf) for leaf in range(1, 100)]
    path_edges = [(n, n + 1) for n in range(200, 207)]
    assert_rows(diameter_bounds(graph(star_edges + path_edges)), [(7, 7, 200, 207)])


def test_diameter_bounds_tighten_when_highest_degree_vertex_is_not_central(graph):
    star_edges = [(0, leaf) for leaf in range(100, 400)] + [
        (8, leaf) for leaf in range(400, 600)
    ]
    (row,) = diameter_bounds(
        graph(star_edges + [(n, n + 1) for n in range(8)])
    ).collect()
    assert row.lower_bound == 10 <= row.upper_bound <= 14


def test_diameter_sweeps_continue_until_bounds_converge(graph):
    # In an 18x18 rook's graph, 289 vertices are at distance 2 from any root. Each needs a BFS, which takes five sweeps.
    edges = [
        (a, b)
        for a in range(324)
        for b in range(a)
        if a // 18 == b // 18 or a % 18 == b % 18
    ]
    assert diameter_bounds(graph(edges)).first()[:2] == (2, 2)


def test_influencers_are_ranked_within_largest_component_excluding_ego_vertices(
    spark, medium_tables
):
    adjacency = load_sample_network(medium_tables, "friends")
    initial_ranks = exact_pagerank(adjacency)
    ego_vertices = {vertex for vertex, rank in initial_ranks.items() if rank >= 0.002}
    subgraph = {
        vertex: neighbors - ego_vertices
        for vertex, neighbors in adjacency.items()
        if vertex not in ego_vertices
    }
    component = search(
        subgraph, max(subgraph, key=lambda vertex: len(subgraph[vertex]))
    )[0]
    assert 2 * len(component) > len(subgraph)
    component_ranks = exact_pagerank({vertex: subgraph[vertex] for vertex in component})
    expected = [
        (vertex, initial_ranks[vertex], rank, rank > 0.0005)
        for vertex, rank in component_ranks.items()
    ]
    assert_rows(networks.friend_influencers(spark, medium_tables), expected)


@pytest.mark.parametrize(
    ("ego_rank", "expected"), [(0.3, [(1, 1.0, True)]), (0.01, [])]
)
def test_influencers_when_no_edges_remain(graph, ego_rank, expected):
    result = networks.find_influencers(graph([(0, 1), (0, 2), (0, 3)]), ego_rank)
    assert_rows(result.vertices.drop("first_pagerank"), expected)
    assert result.edges.isEmpty()


@pytest.mark.parametrize(
    "measure",
    [pagerank, connected_components, distance_histogram, diameter_bounds, betweenness],
)
def test_graph_with_only_self_loops_returns_no_rows(graph, measure):
    assert measure(graph([(1, 1)])).collect() == []


def test_index_adjacency_lists_assigns_ids_in_name_order(table):
    rows = [
        ("u2", ["u10", "u10", "u2"]),
        ("u10", ["u2", "Z"]),
        ("solo", ["solo"]),
        ("shy", []),
        ("u2", None),
    ]
    indexed = index_adjacency_lists(
        table(rows, "who STRING, knows ARRAY<STRING>"), "who", "knows"
    )
    assert_rows(
        indexed.names, [("Z", 0), ("shy", 1), ("solo", 2), ("u10", 3), ("u2", 4)]
    )
    assert_rows(indexed.edges, [(0, 3, "Z", "u10"), (3, 4, "u10", "u2")])


def test_local_components_peak_memory_is_bounded_at_max_merge_size():
    endpoints = np.random.default_rng(0).integers(
        1 << 20, size=(2, 10_000 * components.BATCHES_PER_MERGE)
    )
    arcs = pa.table(
        [*endpoints, *endpoints], ["vertex", "neighbor", "vertex_draw", "neighbor_draw"]
    )
    tracemalloc.start()
    components._local_components(arcs, [])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 64 << 20


@pytest.fixture
def checkpointed_rows(spark, monkeypatch):
    """Record the columns and row count of every checkpointed DataFrame."""
    dataframe_cls = type(spark.range(0))
    checkpoint_stats = []
    original_checkpoint = dataframe_cls.checkpoint

    def record_checkpoint(df):
        checkpointed_df = original_checkpoint(df)
        checkpoint_stats.append((checkpointed_df.columns, checkpointed_df.count()))
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_checkpoint)
    return checkpoint_stats


def test_betweenness_checkpoints_bfs_levels_as_one_row_per_tile(
    graph, checkpointed_rows
):
    betweenness(graph([(0, leaf) for leaf in range(1, 100)]))
    assert (
        max(row_count for columns, row_count in checkpointed_rows if "level" in columns)
        <= 6
    )


def test_pagerank_messages_use_one_row_per_tile_pair(graph, checkpointed_rows):
    edges = [(vertex, vertex * vertex % 101) for vertex in range(101)]
    ranks = {row.vertex: row.pagerank for row in pagerank(graph(edges)).collect()}
    assert ranks == pytest.approx(exact_pagerank(build_adjacency(edges)), rel=1e-6)
    assert (
        max(
            row_count for columns, row_count in checkpointed_rows if "active" in columns
        )
        <= 6
    )


def test_high_degree_vertex_edges_are_distributed_across_tiles(graph, monkeypatch):
    monkeypatch.setattr(messages, "NEIGHBORS_PER_SHARD", 50)
    monkeypatch.setattr(messages, "ARCS_PER_TASK", (100, 500))
    with tiles.tiles_of(
        graph([(0, leaf) for leaf in range(-1000, 1001)])
    ) as tiled_graph:
        tile_sizes = [len(row.holders) for row in tiled_graph.layout.collect()]
    assert max(tile_sizes) < 0.2 * sum(tile_sizes)


def test_diameter_bfs_messages_use_one_row_per_tile_pair(graph, checkpointed_rows):
    assert diameter_bounds(graph([(0, leaf) for leaf in range(1, 100)])).first()[
        :2
    ] == (2, 2)
    assert (
        max(
            row_count for columns, row_count in checkpointed_rows if "active" in columns
        )
        <= 6
    )
