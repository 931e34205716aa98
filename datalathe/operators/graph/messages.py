"""Message passing along edges, the basic step of the iterative graph algorithms."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, coalesce, col, count, expr, lit

from datalathe.functions.hashing import random_bucket
from datalathe.operators.graph.structure import Graph
from datalathe.operators.joins import Lookup
from datalathe.runtime import (
    cached,
    checkpoint,
    checkpoint_with_metrics,
    session_settings,
)

logger = logging.getLogger(__name__)

NEIGHBORS_PER_SHARD = 20_000
# Target (min, max) arcs per task. The minimum limits parallelism; exceeding the maximum adds more tasks than cores.
ARCS_PER_TASK = (20_000, 4_000_000)

_LOOP_SETTINGS = {
    # Adaptive execution loses a checkpoint's partitioning and replans after every stage. The steps don't need
    # it: their partition count is derived from the graph's size, and hubs are sharded beforehand.
    "spark.sql.adaptive.enabled": "false",
    # Size estimates are unreliable after many iterations, so disable the optimizations that depend on them.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    # Keep query planning fast and reuse generated code across iterations.
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}


@dataclass(frozen=True)
class Adjacency:
    """Cached adjacency lists, partitioned by vertex to avoid reshuffling them at each step.

    A hub's list is sharded across partitions, and messages to a hub are combined map-side. This avoids skew:
    neither sending nor receiving puts all of a hub's edges in one task.
    """

    graph: Graph
    vertices: DataFrame
    lists: DataFrame
    hubs: DataFrame | None
    vertex_count: int

    def send(self, state: DataFrame, active: str = "true") -> DataFrame:
        """Send each row of ``state`` to its own vertex and, if it is ``active``, to every neighbour.

        In the result, ``vertex`` is the receiver, and ``sender`` and ``sender_degree`` describe the origin. Since a
        vertex also receives its own row, a step reads the state only once, and steps can be chained in one plan.
        """
        columns = [name for name in state.columns if name != "vertex"]
        join_keys = self.graph.vertex_key
        self_loop_sql = "array(vertex)"
        if self.hubs is not None:
            explode_shards_sql = "explode(sequence(0, nvl(shards, 1) - 1)) AS shard"
            state = state.join(self.hubs, join_keys, "left").selectExpr(
                "*", explode_shards_sql
            )
            join_keys = [*join_keys, "shard"]
            self_loop_sql = "if(shard = 0, array(vertex), NULL)"
        receiver_sql = f"explode(if({active}, receivers, {self_loop_sql})) AS vertex"
        return state.join(self.lists, join_keys).selectExpr(
            *columns, "vertex AS sender", "sender_degree", receiver_sql
        )

    def gather(
        self, state: DataFrame, *aggregates: str, active: str = "true"
    ) -> DataFrame:
        """Run one step: :meth:`send` the state, then reduce each vertex's messages with the SQL ``aggregates``."""
        return (
            self.send(state, active)
            .groupBy(*self.graph.vertex_key)
            .agg(*map(expr, aggregates))
        )


def own(column: str) -> str:
    """Return a SQL aggregate for :meth:`Adjacency.gather` that selects the vertex's own value of ``column``."""
    return f"max(if(sender = vertex, {column}, NULL))"


def kept(*columns: str) -> list[str]:
    """Return SQL aggregates for :meth:`Adjacency.gather` that pass the vertex's own ``columns`` through unchanged."""
    return [f"{own(column)} AS {column}" for column in columns]


class GraphWithStats(NamedTuple):
    """A checkpointed graph, its ``vertices`` with their degrees, and a partition count derived from its size."""

    graph: Graph
    vertices: DataFrame
    vertex_count: int
    has_hubs: bool
    partitions: int


@contextmanager
def adjacency_of(graph: Graph, rows_per_vertex: int = 1) -> Iterator[Adjacency]:
    """Yield the graph's cached :class:`Adjacency`. Checkpoint any result that must outlive the context.

    ``rows_per_vertex`` is the expected size of the state, used to choose the partition count.
    """
    with looping_over(graph, rows_per_vertex) as (
        graph,
        vertices,
        vertex_count,
        has_hubs,
        _,
    ):
        adjacency_lists, hubs = _neighbor_lists(graph, vertices, has_hubs)
        with cached(checkpoint(adjacency_lists)) as adjacency_lists:
            yield Adjacency(graph, vertices, adjacency_lists, hubs, vertex_count)


@contextmanager
def looping_over(graph: Graph, rows_per_vertex: int = 1) -> Iterator[GraphWithStats]:
    """Yield the graph with its statistics, temporarily configuring the session for iterative processing."""
    spark = graph.edges.sparkSession
    graph = Graph(checkpoint(graph.edges), graph.by)
    vertices, metrics = checkpoint_with_metrics(
        graph.degrees(),
        vertices=count("*"),
        arcs=expr("nvl(sum(degree), 0)"),
        degree=expr("nvl(max(degree), 0)"),
    )
    partitions_for_cores, partitions_for_memory = (
        metrics["arcs"] * rows_per_vertex // arcs for arcs in ARCS_PER_TASK
    )
    partitions = max(
        2,
        min(partitions_for_cores, spark.sparkContext.defaultParallelism),
        partitions_for_memory,
    )
    logger.info(
        "graph of %d vertices and %d edges in %d partitions",
        metrics["vertices"],
        metrics["arcs"] // 2,
        partitions,
    )
    with session_settings(
        spark, _LOOP_SETTINGS | {"spark.sql.shuffle.partitions": str(partitions)}
    ):
        yield GraphWithStats(
            graph,
            vertices,
            metrics["vertices"],
            metrics["degree"] > NEIGHBORS_PER_SHARD,
            partitions,
        )


def _neighbor_lists(
    graph: Graph, vertices: DataFrame, has_hubs: bool
) -> tuple[DataFrame, DataFrame | None]:
    """Return each vertex's ``receivers`` (including itself), and the number of ``shards`` per hub if hubs exist."""
    arcs = graph.arcs()
    keys = graph.vertex_key
    hubs = None
    self_loop_sql = "array(vertex)"
    degree_sql = "count(*)"
    if has_hubs:
        shards = ceil(col("degree") / NEIGHBORS_PER_SHARD).alias("shards")
        lookup = Lookup(
            vertices.select(*keys, "degree", shards).filter("shards > 1"), keys
        )
        shard = random_bucket("neighbor", buckets=coalesce("shards", lit(1)))
        arcs = lookup.attach_to(arcs).withColumn("shard", shard)
        keys = [*keys, "shard"]
        self_loop_sql = "if(shard = 0, array(vertex), array())"
        degree_sql = "nvl(max(degree), count(*))"
        hubs = (
            broadcast(lookup.table) if lookup.fits_broadcast else lookup.table
        ).drop("degree")
    aggregates = (
        f"concat(collect_list(neighbor), {self_loop_sql}) AS receivers",
        f"{degree_sql} AS sender_degree",
    )
    return (
        arcs.repartition(*keys)
        .groupBy(*keys)
        .agg(*map(expr, aggregates))
        .sortWithinPartitions(*keys),
        hubs,
    )
