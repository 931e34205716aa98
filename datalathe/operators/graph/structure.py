"""Simple undirected graphs, built from raw edge lists or adjacency lists."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode_outer, greatest, least

from datalathe.operators.encoding import label_index
from datalathe.operators.joins import Lookup


@dataclass(frozen=True)
class Graph:
    """An undirected graph that stores each edge once, with ``low_vertex`` less than ``high_vertex``.

    Vertices are derived from the edge endpoints. The non-null grouping columns ``by`` identify separate graphs within
    one table; every algorithm processes all of them together.
    """

    edges: DataFrame
    by: Sequence[str] = ()

    @classmethod
    def simplify(
        cls,
        raw_edges: DataFrame,
        by: Sequence[str] = (),
        src: str = "src",
        dst: str = "dst",
    ) -> "Graph":
        """Drop self-loops and deduplicate edges, ignoring direction; ``source_rows`` counts the input rows per edge."""
        endpoints = least(src, dst).alias("low_vertex"), greatest(src, dst).alias(
            "high_vertex"
        )
        non_loop_edges = raw_edges.filter(col(src) != col(dst))
        return cls(
            non_loop_edges.groupBy(*by, *endpoints).agg(
                count("*").alias("source_rows")
            ),
            tuple(by),
        )

    @property
    def vertex_key(self) -> list[str]:
        """The columns that identify a vertex."""
        return [*self.by, "vertex"]

    def arcs(self) -> DataFrame:
        """Return every edge in both directions, as ``vertex`` and ``neighbor``."""
        both_directions = "stack(2, low_vertex, high_vertex, high_vertex, low_vertex) AS (vertex, neighbor)"
        return self.edges.selectExpr(*self.by, both_directions)

    def degrees(self) -> DataFrame:
        """Return each ``vertex`` with its ``degree``."""
        return self.arcs().groupBy(*self.vertex_key).agg(count("*").alias("degree"))

    def subgraph(self, vertices: DataFrame) -> "Graph":
        """Return the subgraph induced by ``vertices``, which must be distinct."""
        vertex_lookup = Lookup(vertices.select(*self.vertex_key), self.vertex_key)
        edges = self.edges
        for endpoint in ("low_vertex", "high_vertex"):
            edges = vertex_lookup.renamed({"vertex": endpoint}).attach_to(
                edges, "left_semi"
            )
        return Graph(edges.select(*self.edges.columns), self.by)


class IndexedGraph(NamedTuple):
    """A graph with integer vertex indices.

    ``names`` maps each ``name`` to its ``index``; ``edges`` has both columns per endpoint, suffixed ``_a`` and ``_b``.
    """

    names: DataFrame
    edges: DataFrame


def index_adjacency_lists(
    adjacency_lists: DataFrame, vertex_col: str, neighbors_col: str
) -> IndexedGraph:
    """Convert adjacency lists to an undirected graph whose vertices are indexed from 0 in name order."""
    raw_edges = adjacency_lists.select(
        col(vertex_col).alias("src"), explode_outer(neighbors_col).alias("dst")
    )
    index_lookup = Lookup(
        label_index(raw_edges.selectExpr("stack(2, src, dst) AS name"), "name"),
        ["name"],
    )
    edges = Graph.simplify(raw_edges).edges.selectExpr(
        "low_vertex AS name_a", "high_vertex AS name_b"
    )
    for suffix in "ab":
        edges = index_lookup.renamed(
            {"name": f"name_{suffix}", "index": f"index_{suffix}"}
        ).attach_to(edges)
    return IndexedGraph(
        index_lookup.table, edges.select("index_a", "index_b", "name_a", "name_b")
    )


def with_endpoint_properties(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Add each vertex property ``p`` to the edges as ``src_p`` and ``dst_p``, with nulls for unmatched vertices."""
    properties = [name for name in vertices.columns if name != "vertex"]
    vertex_lookup = Lookup(vertices.dropDuplicates(["vertex"]), ["vertex"])
    joined = edges
    for endpoint in ("src", "dst"):
        joined = vertex_lookup.renamed(
            {"vertex": endpoint} | {name: f"{endpoint}_{name}" for name in properties}
        ).attach_to(joined)
    property_cols = [
        f"{endpoint}_{name}" for name in properties for endpoint in ("src", "dst")
    ]
    return joined.select(
        "src",
        "dst",
        *property_cols,
        *(name for name in edges.columns if name not in ("src", "dst")),
    )
