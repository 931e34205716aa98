"""Exact bridges and two-edge-connected components of a graph.

Each edge gets a random value (``charge``) as supply at one endpoint and demand at the other, and all supplies are routed
over a spanning forest. For any routing, the flow on a bridge equals its own charge, because all other charges cancel on
either side. An edge on a cycle matches only by chance (Pritchard and Thurimella 2011), and a component count check
detects these false positives.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright

from datalathe.functions.hashing import random_sort_key
from datalathe.operators.graph.components import component_labels
from datalathe.operators.graph.forests import route_to_roots
from datalathe.operators.graph.structure import Graph
from datalathe.operators.joins import Lookup
from datalathe.runtime import scratch_table, default_partition_count

# Charges have random signs, so summing trillions of them does not overflow 64 bits.
CHARGE_BITS = 41


def bridges(graph: Graph, seed: int = 0) -> DataFrame:
    """Return every edge with ``is_bridge``, ``cut_off``, ``low_part`` and ``high_part``.

    ``cut_off`` is the vertex count on the smaller side of a bridge, and 0 for other edges. ``low_part`` and
    ``high_part`` are the endpoints' two-edge-connected components, each identified by its lowest vertex.
    """
    keys = graph.vertex_key
    edge_key = [*graph.by, "low_vertex", "high_vertex"]
    graph, tasks = Graph(
        scratch_table(graph.edges.select(*edge_key)), graph.by
    ), default_partition_count(graph.edges.sparkSession)
    for attempt_seed in count(seed):
        candidates, component_count = _balanced_edges(graph, tasks, attempt_seed)
        labels = component_labels(
            Graph(candidates.attach_to(graph.edges, "left_anti"), graph.by), tasks
        )
        component_ids = Lookup(
            labels.groupBy(*graph.by, "label").agg(F.min("vertex").alias("part")),
            [*graph.by, "label"],
        )
        memberships = Lookup(component_ids.attach_to(labels).drop("label"), keys)
        isolated_count = memberships.attach_to(
            Graph(candidates.table, graph.by).degrees(), "left_anti"
        ).count()
        # Each true bridge adds one component when removed, but the first false positive adds none.
        if (
            component_ids.row_count + isolated_count
            == component_count + candidates.row_count
        ):
            break

    edges = candidates.attach_to(graph.edges)
    for endpoint in ("low", "high"):
        edges = memberships.renamed(
            {"vertex": f"{endpoint}_vertex", "part": f"{endpoint}_part"}
        ).attach_to(edges)
    return edges.selectExpr(
        *edge_key,
        "cut_off IS NOT NULL AS is_bridge",
        "nvl(cut_off, 0) AS cut_off",
        "nvl(low_part, low_vertex) AS low_part",
        "nvl(high_part, high_vertex) AS high_part",
    )


def _balanced_edges(graph: Graph, tasks: int, seed: int) -> tuple[Lookup, int]:
    """Return the candidate bridges (flow equals charge) with their ``cut_off``, and the component count."""
    edge_key = graph.edges.columns
    charge = shiftright(
        random_sort_key(*edge_key, seed=seed), 64 - CHARGE_BITS
    ).bitwiseOR(1)
    unpivot_sql = (
        "stack(2, low_vertex, charge, high_vertex, -charge) AS (vertex, charge)"
    )
    endpoints = graph.edges.withColumn("charge", charge).selectExpr(
        *graph.by, unpivot_sql
    )
    supplies = endpoints.groupBy(*graph.vertex_key).agg(
        F.sum("charge").alias("charge"), expr("1L AS vertices")
    )
    flows, roots = route_to_roots(graph, scratch_table(supplies), tasks)

    component_sizes = Lookup(
        roots.table.groupBy(*graph.by, "root").count(), [*graph.by, "root"]
    )
    matching_flows = roots.renamed({"vertex": "low_vertex"}).attach_to(
        flows.filter(col("charge") == charge)
    )
    candidates = component_sizes.attach_to(matching_flows).selectExpr(
        *edge_key, "least(abs(vertices), count - abs(vertices)) AS cut_off"
    )
    return Lookup(candidates, edge_key), component_sizes.row_count
