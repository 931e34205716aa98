"""Connected components by repeated contraction.

Each task finds the local components of its partition of the edges, much like a partial aggregate. Local components that
share a vertex become neighbours in a smaller graph, which is contracted in turn. Each is labelled with its first
vertex in a random order, so the graph shrinks by a constant factor regardless of partitioning (Bögeholz, Brand
and Todor 2020), and even a long chain needs only logarithmically many contractions. When neighbours have similar ids,
two or three are enough.
"""

import logging
from collections.abc import Iterator, Sequence
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc

from datalathe.functions.hashing import random_sort_key
from datalathe.operators.graph.structure import Graph
from datalathe.operators.joins import Lookup, lookup_join
from datalathe.operators.ordering import top_per_group
from datalathe.operators.parts import dense_row_ids
from datalathe.runtime import checkpoint, scratch_table, partition_count_for_size

logger = logging.getLogger(__name__)

# A task merges this many Arrow batches at a time: half a million arcs, at Spark's default batch size.
BATCHES_PER_MERGE = 50
# Avoid over-partitioning small graphs, since a task with few edges has little to merge.
MIN_EDGES_PER_TASK = 250_000


def connected_components(graph: Graph) -> DataFrame:
    """Return every ``vertex`` with its ``component`` (lowest vertex id), ``component_size`` and ``in_largest``.

    Ties for the largest component are broken by the lowest component id.
    """
    labels = component_labels(graph)
    component_key = [*graph.by, "label"]
    components = labels.groupBy(*component_key).agg(
        F.min("vertex").alias("component"), F.count("*").alias("component_size")
    )
    largest = top_per_group(
        components, graph.by, [desc("component_size"), "component"], 1
    )
    ranked = components.join(
        largest.select(*component_key, "rank"), component_key, "left"
    )
    return lookup_join(labels, ranked, component_key).select(
        *graph.vertex_key,
        "component",
        "component_size",
        col("rank").isNotNull().alias("in_largest"),
    )


def component_labels(graph: Graph, partitions: int | None = None) -> DataFrame:
    """Return every ``vertex`` with a ``label``, an arbitrary representative vertex of its component.

    The first contraction runs in ``partitions`` tasks regardless of edge count; by default Spark chooses the number.
    """
    keys = graph.vertex_key
    contractions = []
    remaining = graph
    edge_count = None
    for seed in count():
        labels, remaining = _contract(
            remaining, None if contractions else partitions, edge_count, seed
        )
        contractions.append(labels)
        logger.info(
            "contraction %d grouped %d vertices", len(contractions), labels.row_count
        )
        if not (edge_count := remaining.edges.count()):
            break

    final_labels = contractions.pop()
    for labels in reversed(contractions):
        joined = final_labels.renamed(
            {"vertex": "label", "label": "next_label"}
        ).attach_to(labels.table)
        # An unmatched component was already complete. Its label is one of its own vertices, so it can't collide.
        final_labels = Lookup(
            joined.select(*keys, coalesce("next_label", "label").alias("label")), keys
        )
    return final_labels.table


def range_partition_arcs(
    graph: Graph, partitions: int | None, edge_count: int | None, seed: int
) -> DataFrame:
    """Range-partition the arcs for one contraction and add a random sort key for each endpoint.

    Range partitioning colocates a vertex's arcs while letting a hub's arcs span several tasks. If ``edge_count`` is
    given, the result is coalesced to avoid undersized partitions.
    """
    arcs = graph.arcs()
    arc_key = [*graph.vertex_key, "neighbor"]
    arcs = (
        arcs.repartitionByRange(partitions, *arc_key)
        if partitions
        else arcs.repartitionByRange(*arc_key)
    )
    if edge_count is not None:
        arcs = arcs.coalesce(edge_count // MIN_EDGES_PER_TASK + 1)
    arcs = arcs.sortWithinPartitions(*graph.vertex_key)
    return arcs.withColumns(
        {
            f"{endpoint}_draw": random_sort_key(endpoint, seed=seed)
            for endpoint in ("vertex", "neighbor")
        }
    )


def index_local_vertices(
    arcs: pa.Table, by: Sequence[str]
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the distinct vertices of ``arcs`` ordered by random sort key, and the indices of each arc's endpoints."""
    keys = [*by, "vertex"]
    endpoints = pa.concat_tables(
        pa.table(
            arcs.select([*by, endpoint, f"{endpoint}_draw"]).columns, [*keys, "draw"]
        )
        for endpoint in ("vertex", "neighbor")
    )
    vertex_ids = dense_row_ids(endpoints.select(keys))
    row_by_vertex = np.zeros(vertex_ids.max() + 1, dtype=np.int64)
    row_by_vertex[vertex_ids] = np.arange(len(endpoints))
    sort_order = np.argsort(endpoints["draw"].to_numpy()[row_by_vertex])
    return endpoints.select(keys).take(row_by_vertex[sort_order]), *np.split(
        np.argsort(sort_order)[vertex_ids], 2
    )


def _contract(
    graph: Graph, partitions: int | None, edge_count: int | None, seed: int
) -> tuple[Lookup, Graph]:
    """Run one contraction. Return one local component ``label`` per vertex, and the contracted graph."""
    by, keys = list(graph.by), graph.vertex_key

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(filter(len, batches), BATCHES_PER_MERGE):
            yield from _local_components(pa.Table.from_batches(chunk), by).to_batches()

    arcs = range_partition_arcs(graph, partitions, edge_count, seed)
    memberships = checkpoint(
        arcs.mapInArrow(merge, arcs.selectExpr(*keys, "neighbor AS group").schema)
    )
    partition_count = partition_count_for_size(
        arcs.sparkSession, memberships.count(), MIN_EDGES_PER_TASK
    )
    memberships = memberships.coalesce(partition_count)
    labels = Lookup(
        memberships.groupBy(*keys)
        .agg(F.min("group").alias("label"))
        .coalesce(partition_count),
        keys,
    )
    contracted = Graph.simplify(
        labels.attach_to(memberships), by, src="label", dst="group"
    )
    return labels, Graph(
        scratch_table(contracted.edges.coalesce(partition_count)), graph.by
    )


def _local_components(arcs: pa.Table, by: Sequence[str]) -> pa.Table:
    """Return each ``vertex`` in ``arcs`` with its connected component (``group``), using only these arcs."""
    vertices, src, dst = index_local_vertices(arcs, by)
    return vertices.append_column(
        "group", vertices["vertex"].take(_min_component_labels(len(vertices), src, dst))
    )


def _min_component_labels(size: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Label each of ``size`` vertices with the lowest index in its component, given edges from ``one`` to ``other``."""
    roots = np.arange(size)
    while len(one):
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        crosses_components = roots[one] != roots[other]
        one = roots[one[crosses_components]]
        other = roots[other[crosses_components]]
    return roots
