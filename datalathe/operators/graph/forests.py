"""Subtree sums over a spanning forest, computed in a few contractions regardless of its depth.

Each task builds a rooted spanning forest of its partition of the edges. Trees that share a vertex become neighbours in
a smaller graph, which is processed recursively, as in :mod:`components`. As the recursion unwinds, the flow between two
trees is applied at their shared vertex, and each task sums its trees bottom-up.
"""

import logging
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
)

from datalathe.operators.graph.components import (
    BATCHES_PER_MERGE,
    range_partition_arcs,
    index_local_vertices,
)
from datalathe.operators.graph.structure import Graph
from datalathe.operators.joins import Lookup
from datalathe.runtime import checkpoint, scratch_table

logger = logging.getLogger(__name__)

_ENDS = ["low_vertex", "high_vertex"]


class Routing(NamedTuple):
    """The signed edge ``flows`` from ``low_vertex`` to ``high_vertex``, and each vertex's ``root``."""

    flows: DataFrame
    roots: Lookup


def route_to_roots(
    graph: Graph, supplies: DataFrame, partitions: int | None = None
) -> Routing:
    """Route each vertex's ``supplies`` (any integer columns) along edges to a single root per component.

    Edges missing from the result have zero flow. The routes don't depend on the supplies, so flows are linear in them.
    The first contraction runs in ``partitions`` tasks; by default Spark chooses the number.
    """
    return _route(graph, supplies, partitions, edge_count=None, level=0)


def spanning_forest(size: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the parent array of a spanning forest over ``size`` vertices, given arcs in both directions.

    Each tree is rooted at its lowest vertex, which is its own parent. Every vertex links to its lowest neighbour, and
    the resulting trees are merged recursively (Borůvka 1926). A tree attaches to another by one arc, and is
    re-rooted by reversing the path from that arc to its old root.
    """
    parents = np.arange(size)
    np.minimum.at(parents, one, other)
    roots = _find_roots(parents)
    crosses_trees = roots[one] != roots[other]
    if not crosses_trees.any():
        return parents
    one = one[crosses_trees]
    other = other[crosses_trees]
    link_arcs = np.flatnonzero(
        spanning_forest(size, roots[one], roots[other])[roots[one]] == roots[other]
    )
    link_arcs = link_arcs[np.unique(roots[one[link_arcs]], return_index=True)[1]]
    on_root_path = (
        subtree_sums(parents, np.bincount(one[link_arcs], minlength=size)) > 0
    )
    to_reverse = np.flatnonzero(on_root_path & (parents != np.arange(size)))
    parents[parents[to_reverse]] = to_reverse
    parents[one[link_arcs]] = other[link_arcs]
    return parents


def subtree_sums(parents: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` over each vertex's subtree by pointer jumping, which doubles the depth covered at each step."""
    sums = values.copy()
    ancestors = np.where(parents == np.arange(len(parents)), -1, parents)
    active = np.flatnonzero(ancestors >= 0)
    while len(active):
        np.add.at(sums, ancestors[active], sums[active])
        ancestors[active] = ancestors[ancestors[active]]
        active = active[ancestors[active] >= 0]
    return sums


def _find_roots(parents: np.ndarray) -> np.ndarray:
    while (parents[parents] != parents).any():
        parents = parents[parents]
    return parents


def _route(
    graph: Graph,
    supplies: DataFrame,
    partitions: int | None,
    edge_count: int | None,
    level: int,
) -> Routing:
    keys = graph.vertex_key
    edge_key = [*graph.by, *_ENDS]
    value_columns = [name for name in supplies.columns if name not in keys]
    sum_exprs = [F.sum(name).alias(name) for name in value_columns]
    forest = checkpoint(
        _local_forests(
            range_partition_arcs(graph, partitions, edge_count, seed=level), graph.by
        )
    )
    # A vertex has a replica (``seat``) in each chunk with one of its edges. Supplies start at the primary (``home``).
    replicas = forest.select(*keys, struct("root", "share", "place").alias("seat"))
    primaries = Lookup(replicas.groupBy(*keys).agg(F.min("seat").alias("home")), keys)
    cross_tree_replicas = primaries.attach_to(replicas).filter("seat.root != home.root")
    links = cross_tree_replicas.groupBy(
        *graph.by, expr("home.root AS low_vertex"), expr("seat.root AS high_vertex")
    )
    links = scratch_table(links.agg(F.min(struct("home", "seat")).alias("via")))
    logger.info("contraction %d spanned %d vertices", level + 1, primaries.row_count)

    primary_supplies = primaries.attach_to(supplies, "inner")
    inflows = primary_supplies.select("home.share", "home.place", *value_columns)
    roots = primaries.table.select(*keys, "home.root")
    if link_count := links.count():
        tree_supplies = scratch_table(
            primary_supplies.groupBy(*graph.by, expr("home.root AS vertex")).agg(
                *sum_exprs
            )
        )
        contracted_routing = _route(
            Graph(links.drop("via"), graph.by),
            tree_supplies,
            None,
            link_count,
            level + 1,
        )
        link_flows = contracted_routing.flows.join(links, edge_key)
        inflows = inflows.union(
            link_flows.select(
                "via.home.share",
                "via.home.place",
                *(-col(name) for name in value_columns),
            )
        )
        inflows = inflows.union(
            link_flows.select("via.seat.share", "via.seat.place", *value_columns)
        )
        joined = contracted_routing.roots.renamed(
            {"vertex": "root", "root": "next_root"}
        ).attach_to(roots)
        roots = joined.select(*keys, coalesce("next_root", "root").alias("root"))

    def sum_subtrees(trees: pa.Table, chunk_inflows: pa.Table) -> pa.Table:
        trees = trees.sort_by("place")
        subtree_totals = trees.select([*keys, "parent"])
        for name in value_columns:
            values = np.zeros(len(trees), np.int64)
            np.add.at(
                values,
                chunk_inflows["place"].to_numpy(),
                chunk_inflows[name].to_numpy(),
            )
            subtree_totals = subtree_totals.append_column(
                name, [subtree_sums(trees["parent_place"].to_numpy(), values)]
            )
        return subtree_totals

    schema = forest.select(
        *keys, "parent", *(lit(None).cast("long").alias(name) for name in value_columns)
    ).schema
    subtree_totals = (
        forest.groupBy("share")
        .cogroup(inflows.groupBy("share"))
        .applyInArrow(sum_subtrees, schema)
    )
    endpoints = least("vertex", "parent").alias("low_vertex"), greatest(
        "vertex", "parent"
    ).alias("high_vertex")
    signed_flows = subtree_totals.withColumns(
        {name: expr("if(vertex < parent, 1, -1)") * col(name) for name in value_columns}
    )
    flows = (
        signed_flows.filter("vertex != parent")
        .groupBy(*graph.by, *endpoints)
        .agg(*sum_exprs)
    )
    return Routing(scratch_table(flows), Lookup(roots, keys))


def _local_forests(arcs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a forest per chunk of arcs (``share``), with each vertex's index (``place``), ``parent`` and ``root``."""

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(filter(len, batches), BATCHES_PER_MERGE):
            vertices, src, dst = index_local_vertices(pa.Table.from_batches(chunk), by)
            parents = spanning_forest(
                len(vertices), np.append(src, dst), np.append(dst, src)
            )
            ancestor_columns = vertices["vertex"].take(parents), vertices[
                "vertex"
            ].take(_find_roots(parents))
            index_columns = (
                pa.repeat(chunk[0]["arc_no"][0], len(vertices)),
                np.arange(len(vertices)),
                parents,
            )
            yield from pa.table(
                [*vertices.columns, *ancestor_columns, *index_columns], schema.names
            ).to_batches()

    forest_columns = (
        "vertex AS parent",
        "vertex AS root",
        "0L AS share",
        "0L AS place",
        "0L AS parent_place",
    )
    schema = arcs.selectExpr(*by, "vertex", *forest_columns).schema
    return arcs.withColumn("arc_no", monotonically_increasing_id()).mapInArrow(
        build_forests, schema
    )
