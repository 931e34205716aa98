"""Shortest-path distances by multi-source breadth-first search (BFS), using one bit per source."""

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc, expr, greatest, lit, log10

from datalathe.functions.hashing import random_sort_key
from datalathe.operators.graph.components import component_labels
from datalathe.operators.graph.messages import adjacency_of, kept
from datalathe.operators.graph.structure import Graph
from datalathe.operators.graph.tiles import VertexProgram, PartitionedGraph, tiles_of
from datalathe.operators.joins import lookup_join
from datalathe.operators.ordering import top_per_group, with_position
from datalathe.runtime import (
    checkpoint,
    checkpoint_with_metrics,
    create_literal_table,
    scratch_table,
)

WORD_BITS = 64
# A root's rank and the distance to it are packed into one integer, so a single minimum picks the best root and path.
_DEPTH_BITS = 23
_UNREACHABLE = np.int64(np.iinfo(np.int64).max)


def sample_sources(graph: Graph, max_sources: int, seed: int) -> DataFrame:
    """Return every ``vertex``, with a zero-based ``source_no`` for a uniform sample of up to ``max_sources`` per component.

    ``weight`` is the sampling weight: the number of vertices in the component that each source represents.
    """
    vertices = component_labels(graph).withColumnRenamed("label", "component")
    component_key = [*graph.by, "component"]
    weights = vertices.groupBy(*component_key).agg(
        greatest(count("*") / max_sources, lit(1.0)).alias("weight")
    )
    numbered = _numbered_sources(
        vertices, graph, [random_sort_key("vertex", seed=seed + 1)], max_sources
    )
    return checkpoint(
        lookup_join(numbered, weights, component_key).select(
            *graph.vertex_key, "source_no", "weight"
        )
    )


def distance_histogram(
    graph: Graph, source_words: int = 15, seed: int = 0
) -> DataFrame:
    """Estimate the number of connected vertex ``pairs`` at each ``distance``, and its base-10 logarithm.

    Runs BFS from 64 times ``source_words`` vertices per component. Counts for smaller components are exact, as is the
    total. With the default 960 sources, the fraction of pairs at each distance has a standard error of at most 1.6%,
    and usually half of that or less.
    """
    masks = [f"seen_{word}" for word in range(source_words)]
    reached_sql = " + ".join(f"bit_count({mask})" for mask in masks)
    aggregates = [
        *kept("weight", "reached"),
        *(f"bit_or({mask}) AS {mask}" for mask in masks),
    ]
    rows = []
    sources = sample_sources(graph, WORD_BITS * source_words, seed)
    with adjacency_of(graph) as adjacency:
        state = sources.selectExpr(
            "*", *(f"{_source_bit(word)} AS {mask}" for word, mask in enumerate(masks))
        )
        state = state.selectExpr(
            "*", f"{reached_sql} AS gain", f"{reached_sql} AS reached"
        )
        while True:
            next_state = adjacency.gather(
                state, *aggregates, active="gain > 0"
            ).selectExpr(
                *graph.vertex_key,
                "weight",
                *masks,
                f"{reached_sql} - reached AS gain",
                f"{reached_sql} AS reached",
            )
            state, metrics = checkpoint_with_metrics(
                next_state, pairs=expr("sum(cast(gain * weight / 2 AS DECIMAL(38, 9)))")
            )
            if not metrics["pairs"]:
                break
            rows.append((len(rows) + 1, float(metrics["pairs"])))
    histogram = create_literal_table(
        graph.edges.sparkSession, rows, "distance INT, pairs DOUBLE"
    )
    return histogram.withColumn("log_pairs", log10("pairs"))


def diameter_bounds(graph: Graph, tightness: float = 0.75, roots: int = 3) -> DataFrame:
    """Return guaranteed bounds on each graph's diameter, and two vertices that are ``lower_bound`` apart.

    Runs BFS from a root in each component, then sweeps from the 64 deepest vertices. The greatest distance found is
    the lower bound. Any other shortest path joins two vertices that were never sources, and is no longer than the path
    through the root (Crescenzi et al. 2013). Sweeps repeat until the lower bound reaches ``tightness`` times the upper
    bound. Before each of the first ``roots`` sweeps, the root moves to the most central vertex found. It is then fixed,
    and each sweep uses the deepest remaining vertices, which guarantees that the upper bound eventually decreases.
    """
    keys = graph.vertex_key
    with tiles_of(graph) as partitioned:
        state = partitioned.vertices.selectExpr(
            "*", "0 AS farthest", "false AS was_source"
        )
        bounds = None
        for sweep in itertools.count():
            if sweep < roots:
                depths = _rooted_components(
                    partitioned, state, [asc("farthest"), desc("degree")]
                )
            with_depths = depths.join(state, keys)
            if 0 < sweep < roots:
                bounds, is_tight = _refine_diameter_bounds(
                    graph, [bounds], with_depths, tightness
                )
                if is_tight:
                    break
            order_by = [
                asc("was_source"),
                desc("depth"),
                desc("farthest"),
                random_sort_key("vertex"),
            ]
            sources = checkpoint(
                _numbered_sources(with_depths, graph, order_by, WORD_BITS)
            )
            sweep_result = (
                sources.join(_multi_source_bfs(partitioned, sources), keys)
                .withColumn("was_source", expr("was_source OR source_no IS NOT NULL"))
                .withColumn("farthest", greatest("farthest", "last"))
            )
            candidates = [
                _longest_paths(sweep_result, graph),
                *([] if bounds is None else [bounds]),
            ]
            bounds, is_tight = _refine_diameter_bounds(
                graph, candidates, sweep_result, tightness
            )
            if is_tight:
                break
            state = scratch_table(sweep_result.select(*state.columns))
    return bounds.selectExpr(
        *graph.by,
        "path.length AS lower_bound",
        "greatest(path.length, detour) AS upper_bound",
        "path.vertex_a",
        "path.vertex_b",
    )


def _rooted_components(
    partitioned: PartitionedGraph, vertices: DataFrame, order_by: Sequence[Column]
) -> DataFrame:
    """Return each ``vertex`` with its ``component`` id and ``depth`` below the component's first vertex by ``order_by``."""
    keys = partitioned.graph.vertex_key

    def send(state: np.ndarray) -> np.ndarray:
        active, route = state
        return np.where(active, route + 1, _UNREACHABLE)

    def update(state: np.ndarray, messages: np.ndarray, _: int) -> list[np.ndarray]:
        return [messages < state[1], np.minimum(messages, state[1])]

    ranked = with_position(vertices, [*order_by, random_sort_key("vertex"), *keys])
    initial_state = ranked.selectExpr(
        *keys, "1 AS active", f"shiftleft(position, {_DEPTH_BITS}) AS route"
    )
    return partitioned.until_quiet(
        initial_state, VertexProgram(np.minimum, _UNREACHABLE, send, update)
    ).selectExpr(
        *keys,
        f"shiftright(route, {_DEPTH_BITS}) AS component",
        f"int(route % {1 << _DEPTH_BITS}) AS depth",
    )


def _numbered_sources(
    vertices: DataFrame, graph: Graph, order_by: Sequence[Column], max_sources: int
) -> DataFrame:
    """Add a zero-based ``source_no`` for the first ``max_sources`` vertices of each component, and null for the rest."""
    sources = top_per_group(
        vertices, [*graph.by, "component"], [*order_by, "vertex"], max_sources
    )
    return vertices.join(
        sources.selectExpr(*graph.vertex_key, "rank - 1 AS source_no"),
        graph.vertex_key,
        "left",
    )


def _source_bit(word: int) -> str:
    return f"if(source_no DIV {WORD_BITS} = {word}, shiftleft(1L, source_no % {WORD_BITS}), 0L)"


def _multi_source_bfs(partitioned: PartitionedGraph, sources: DataFrame) -> DataFrame:
    """Return each vertex's distance to its farthest sources (``last``) and their bitmask (``latecomers``)."""
    keys = partitioned.graph.vertex_key

    def send(state: np.ndarray) -> np.ndarray:
        active, _, farthest_sources, _ = state
        return active * farthest_sources

    def update(state: np.ndarray, messages: np.ndarray, level: int) -> list[np.ndarray]:
        _, seen, farthest_sources, max_distance = state
        new_bits = messages & ~seen
        return [
            new_bits != 0,
            seen | new_bits,
            np.where(new_bits, new_bits, farthest_sources),
            np.where(new_bits, level, max_distance),
        ]

    initial_state = sources.selectExpr(*keys, f"{_source_bit(0)} AS seen")
    initial_state = initial_state.selectExpr(
        *keys, "int(seen != 0) AS active", "seen", "seen AS latecomers", "0 AS last"
    )
    final_state = partitioned.until_quiet(
        initial_state, VertexProgram(np.bitwise_or, np.int64(0), send, update)
    )
    return final_state.selectExpr(*keys, "int(last) AS last", "latecomers")


def _longest_paths(sweep_result: DataFrame, graph: Graph) -> DataFrame:
    """Return the longest shortest ``path`` (length and endpoints) from any source in each component."""
    targets = top_per_group(
        sweep_result.drop("source_no"), ["component"], [desc("last"), "vertex"], 1
    )
    sources = sweep_result.filter("source_no IS NOT NULL").selectExpr(
        "component", "source_no", "vertex AS source"
    )
    path_sql = "struct(last AS length, least(vertex, source) AS vertex_a, greatest(vertex, source) AS vertex_b) AS path"
    farthest_pairs = targets.join(sources, "component").filter(
        "getbit(latecomers, source_no) = 1"
    )
    return farthest_pairs.selectExpr(*graph.by, path_sql)


def _refine_diameter_bounds(
    graph: Graph, candidates: list[DataFrame], depths: DataFrame, tightness: float
) -> tuple[DataFrame, bool]:
    """Return each graph's longest ``path`` and best upper bound on other paths (``detour``), and whether all are tight."""
    combined = depths.groupBy(*graph.by).agg(
        expr("2 * max(if(was_source, 0, depth)) AS detour")
    )
    for candidate in candidates:
        combined = combined.unionByName(candidate, allowMissingColumns=True)
    best_bounds = (
        combined.groupBy(*graph.by)
        .agg(F.max("path").alias("path"), F.min("detour").alias("detour"))
        .dropna()
    )
    bounds, metrics = checkpoint_with_metrics(
        best_bounds, loose=expr(f"count_if(path.length < floor({tightness} * detour))")
    )
    return bounds, not metrics["loose"]
