"""Betweenness centrality of vertices and edges, estimated from a uniform sample of sources.

The arcs are partitioned once into tiles. Each BFS level, across all sources, is then a single join of the tiles with
one message per arc that lists the sources traversing it. Several levels run in one job. A hub's arcs span many tiles,
so Spark aggregates the messages to a hub and replicates the result to each of those tiles.

Between tasks, the rows of each tile and level are serialized into one compressed batch (the ``parcel`` column). A step
deserializes only the batches it needs and passes the others through unchanged.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, expr, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from datalathe.functions.hashing import random_bucket
from datalathe.functions.parcels import from_parcel, to_parcel
from datalathe.functions.vectors import from_matrix, group_rows_by_key
from datalathe.operators.graph import messages
from datalathe.operators.graph.distances import sample_sources
from datalathe.operators.graph.structure import Graph
from datalathe.operators.joins import Lookup
from datalathe.runtime import cached, checkpoint, checkpoint_with_metrics

logger = logging.getLogger(__name__)

LEVELS_PER_JOB = 7
# Target (min, max) of arcs times sources per tile. The minimum limits parallelism; the maximum bounds memory use.
CELLS_PER_PARTITION = (750_000, 8_000_000)
# A row's ``level`` is the distance from its sources to its vertex. Negative values mark other row types.
_MESSAGE, _MESSAGE_TO_HUB, _CREDIT = -1, -2, -3
_MESSAGE_COLUMNS = ["tile", "level", "vertex", "sender", "weight", "sources", "values"]
_MESSAGE_BATCH_SCHEMA = "tile INT, level INT, size LONG, parcel BINARY"
_ENDPOINT_COLUMNS = ["low_vertex", "high_vertex"]


def betweenness(graph: Graph, sources: int = 256, seed: int = 0) -> DataFrame:
    """Estimate the fraction of vertex pairs whose shortest paths use each vertex and edge of a single graph.

    The result has ``kind`` ('vertex' or 'edge'), the endpoints ``vertex_a`` and ``vertex_b``, and ``betweenness``.

    Runs Brandes's (2001) algorithm from up to ``sources`` vertices per component; smaller components are exact.
    Contributions are scaled linearly by distance from the source, which is unbiased and avoids overestimating the
    neighbours of a source (Geisberger, Sanders and Schultes 2008).
    """
    if graph.by:
        raise ValueError("betweenness takes one graph at a time")
    edges, metrics = checkpoint_with_metrics(
        graph.edges.select(*_ENDPOINT_COLUMNS), arcs=2 * F.count("*")
    )
    tiles_for_cores, tiles_for_memory = (
        metrics["arcs"] * sources // cells for cells in CELLS_PER_PARTITION
    )
    tile_count = max(
        2,
        min(tiles_for_cores, edges.sparkSession.sparkContext.defaultParallelism),
        tiles_for_memory,
    )
    vertices, (arcs, has_hubs) = sample_sources(
        Graph(edges), sources, seed
    ), _partition_arcs(Graph(edges), tile_count)

    contributions = vertices.selectExpr(
        "vertex AS vertex_a", "vertex AS vertex_b", "0D AS credit"
    )
    contributions = contributions.union(edges.selectExpr(*_ENDPOINT_COLUMNS, "0D"))
    with cached(arcs) as arcs:
        bfs = _MultiSourceBFS(arcs, tile_count, has_hubs, sources)
        initial_state = vertices.where("source_no IS NOT NULL").selectExpr(
            "vertex", "weight", "source_no", "1D AS value"
        )
        for job_result in bfs.run_back(bfs.run_out(initial_state)):
            edge_sql = "least(vertex, sender), greatest(vertex, sender), values[1]"
            contributions = contributions.union(
                job_result.selectExpr(
                    f"stack(2, vertex, vertex, values[0], {edge_sql})"
                )
            )
    vertex_count = vertices.count()
    centrality = (
        F.sum("credit") / max(1.0, vertex_count * (vertex_count - 1) / 2)
    ).alias("betweenness")
    kind = expr("if(vertex_a = vertex_b, 'vertex', 'edge') AS kind")
    return (
        contributions.groupBy("vertex_a", "vertex_b").agg(centrality).select(kind, "*")
    )


def _partition_arcs(graph: Graph, tile_count: int) -> tuple[DataFrame, bool]:
    """Return the arcs partitioned by ``tile``, with the reverse arc's tile as ``target``, and whether hubs exist."""
    shards = ceil(col("degree") / messages.NEIGHBORS_PER_SHARD).alias("shards")
    hubs = Lookup(
        graph.degrees().select("vertex", shards).where("shards > 1"), ["vertex"]
    )
    arcs = graph.arcs()
    for endpoint in ("vertex", "neighbor"):
        arcs = (
            hubs.renamed({"vertex": endpoint, "shards": f"{endpoint}_shards"})
            .attach_to(arcs)
            .fillna({f"{endpoint}_shards": 1})
        )

    def assign_tile(src: str, dst: str) -> Column:
        return random_bucket(
            src, random_bucket(dst, buckets=col(f"{src}_shards")), buckets=tile_count
        ).cast("int")

    tile_columns = assign_tile("vertex", "neighbor").alias("tile"), assign_tile(
        "neighbor", "vertex"
    ).alias("target")
    kind = (
        when(col("neighbor_shards") > 1, _MESSAGE_TO_HUB)
        .otherwise(_MESSAGE)
        .alias("kind")
    )
    return (
        arcs.select(*tile_columns, kind, "vertex", "neighbor").repartitionById(
            tile_count, "tile"
        ),
        hubs.row_count > 0,
    )


@dataclass(frozen=True)
class _MultiSourceBFS:
    """Breadth-first search from ``width`` sources per component, over ``arcs`` partitioned by tile."""

    arcs: DataFrame
    tile_count: int
    has_hubs: bool
    width: int

    def run_out(self, initial_state: DataFrame) -> list[tuple[list[int], DataFrame]]:
        """Run the forward pass. Return each job's levels and its serialized path counts per vertex and level."""
        rows, jobs = self._to_all_tiles(initial_state), []
        for first_level in count(0, LEVELS_PER_JOB):
            levels = range(first_level, first_level + LEVELS_PER_JOB)
            for level in levels:
                rows = self._step(
                    rows, _Tile.reach, level, range(max(level - 2, 0), level)
                )
            metrics = {
                str(level): F.sum(when(col("level") == level, col("size")))
                for level in levels
            }
            rows, level_sizes = checkpoint_with_metrics(rows, **metrics)
            nonempty_levels = [level for level in levels if level_sizes[str(level)]]
            for level in filter(None, nonempty_levels):
                logger.info(
                    "the searches reached %d vertices at distance %d",
                    level_sizes[str(level)],
                    level,
                )
            jobs += (
                [(nonempty_levels, rows.where(col("level") >= first_level))]
                if nonempty_levels
                else []
            )
            if len(nonempty_levels) < LEVELS_PER_JOB:
                return jobs
            # In an undirected graph, BFS can only revisit its last two levels, so drop the earlier ones.
            rows = rows.where(~col("level").between(0, levels[-1] - 2))

    def run_back(self, jobs: list[tuple[list[int], DataFrame]]) -> list[DataFrame]:
        """Run the backward pass. ``values`` holds each level's contributions to ``vertex`` and its edge to ``sender``."""
        contributions, pending = [], None
        for levels, rows in reversed(jobs):
            rows = rows if pending is None else rows.union(pending)
            for level in reversed(levels):
                rows = self._step(rows, _Tile.earn, level, range(level, level + 1))
            rows = checkpoint(rows)
            is_contribution = col("level") == _CREDIT
            contributions = [*contributions, self._opened(rows.where(is_contribution))]
            pending = rows.where(~is_contribution)
        return contributions

    def _step(
        self,
        rows: DataFrame,
        process_tile: Callable[["_Tile", int], list[pa.Table]],
        level: int,
        input_levels: range,
    ) -> DataFrame:
        """Run ``process_tile`` on each tile's messages and ``input_levels``, keeping contributions and lower levels."""
        width = self.width

        def process_group(arcs: pa.Table, batches: pa.Table) -> pa.Table:
            levels = batches["level"].to_numpy()
            outputs = [
                batches.filter((levels == _CREDIT) | (levels >= 0) & (levels < level))
            ]
            if len(
                payloads := batches["parcel"].filter(
                    np.isin(levels, [_MESSAGE, _MESSAGE_TO_HUB, *input_levels])
                )
            ):
                input_rows = pa.concat_tables(map(from_parcel, payloads))
                results = filter(
                    len, process_tile(_Tile(arcs, input_rows, width), level)
                )
                outputs += [
                    _serialize_message_batches(table.cast(input_rows.schema))
                    for table in results
                ]
            return pa.concat_tables(table.cast(batches.schema) for table in outputs)

        tiles = self.arcs.selectExpr(
            *(f"{name} AS {name}" for name in self.arcs.columns)
        ).groupBy("tile")
        cogrouped = tiles.cogroup(
            rows.repartitionById(self.tile_count, "tile").groupBy("tile")
        )
        rows = cogrouped.applyInArrow(process_group, _MESSAGE_BATCH_SCHEMA)
        if not self.has_hubs:
            return rows
        rows = checkpoint(rows)
        explode_sql = "inline(arrays_zip(sources, values)) AS (source_no, value)"
        hub_messages = self._opened(rows.where(col("level") == _MESSAGE_TO_HUB))
        return rows.union(self._to_all_tiles(hub_messages.selectExpr("*", explode_sql)))

    def _to_all_tiles(self, entries: DataFrame) -> DataFrame:
        """Sum ``value`` by vertex and source, and emit one message to every tile that contains the vertex."""
        totals = entries.groupBy("vertex", "weight", "source_no").agg(
            F.sum("value").alias("value")
        )
        per_vertex = totals.groupBy("vertex", "weight").agg(
            collect_list(struct("source_no", "value")).alias("own")
        )
        replicated = per_vertex.join(
            self.arcs.select("tile", "vertex").distinct(), "vertex"
        )
        payload_exprs = "weight", "cast(own.source_no AS ARRAY<INT>)", "own.value"
        rows = replicated.selectExpr(
            "tile", str(_MESSAGE), "vertex", "nullif(vertex, vertex)", *payload_exprs
        ).toDF(*_MESSAGE_COLUMNS)
        sources_field = pa.field(
            "sources", pa.list_(pa.from_numpy_dtype(np.min_scalar_type(self.width - 1)))
        )
        schema = to_arrow_schema(self._row_schema).set(
            _MESSAGE_COLUMNS.index("sources"), sources_field
        )

        def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield from _serialize_message_batches(
                    pa.table(batch).cast(schema)
                ).to_batches()

        return rows.mapInArrow(serialize, _MESSAGE_BATCH_SCHEMA)

    def _opened(self, serialized: DataFrame) -> DataFrame:
        """Deserialize the batches in the ``parcel`` column into rows."""
        schema = to_arrow_schema(self._row_schema)

        def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for payload in (
                payload for batch in batches for payload in batch["parcel"]
            ):
                yield from from_parcel(payload).cast(schema).to_batches()

        return serialized.mapInArrow(deserialize, self._row_schema)

    @property
    def _row_schema(self) -> StructType:
        columns = (
            "tile",
            "kind",
            "vertex",
            "neighbor",
            "0D",
            "array(int(NULL))",
            "array(double(NULL))",
        )
        return (
            self.arcs.selectExpr(*columns).toDF(*_MESSAGE_COLUMNS).schema.toNullable()
        )


def _serialize_message_batches(rows: pa.Table) -> pa.Table:
    """Serialize the rows into one compressed batch per ``tile`` and ``level``, with the row count as ``size``."""
    group_keys = (rows["tile"].to_numpy().astype(np.int64) << 32) + rows[
        "level"
    ].to_numpy()
    groups = list(group_rows_by_key(np.arange(len(rows)), group_keys).values())
    key_table = rows.select(["tile", "level"]).take([indices[0] for indices in groups])
    payloads = pa.array([to_parcel(rows.take(indices), "zstd") for indices in groups])
    return key_table.append_column(
        "size", pa.array(map(len, groups), pa.int64())
    ).append_column("parcel", payloads)


class _Tile:
    """The arcs and rows of one tile. A cell is the flattened index of a (vertex, source) pair."""

    def __init__(self, arcs: pa.Table, rows: pa.Table, width: int):
        self._arcs = arcs
        self._rows = rows
        self._width = width
        self._levels = rows["level"].to_numpy()
        senders = arcs["vertex"].combine_chunks().dictionary_encode()
        sources = rows["sources"].combine_chunks()
        self._vertices = senders.dictionary
        self._senders = senders.indices.to_numpy()
        vertex_indices = (
            pc.index_in(rows["vertex"], self._vertices).to_numpy().astype(np.int64)
        )
        self._row_numbers = sources.value_parent_indices().to_numpy()
        self._cells = (
            vertex_indices[self._row_numbers] * width + sources.flatten().to_numpy()
        )
        self._values, self._weights = pc.list_flatten(
            rows["values"]
        ).to_numpy(), np.zeros(len(self._vertices))
        self._weights[vertex_indices] = rows["weight"].to_numpy()

    def reach(self, level: int) -> list[pa.Table]:
        """Record newly visited cells as this level's frontier and send their shortest-path counts to neighbours."""
        path_counts = self._summed(self._levels == _MESSAGE)
        path_counts[self._cells[self._levels[self._row_numbers] >= 0]] = 0
        cells = np.flatnonzero(path_counts)
        payloads = self._by_vertex(cells, path_counts[cells])
        indices = np.unique(cells // self._width)
        key_columns = pa.repeat(self._arcs["tile"][0], len(indices)), np.full(
            len(indices), level
        )
        frontier = pa.table(
            [
                *key_columns,
                self._vertices.take(indices),
                pa.nulls(len(indices)),
                *payloads.take(indices).columns,
            ],
            _MESSAGE_COLUMNS,
        )
        return [frontier, self._sent(payloads)]

    def earn(self, level: int) -> list[pa.Table]:
        """Compute contributions for the edges from this level to the next and propagate dependencies backward.

        A dependency is per shortest path to a vertex: the sum over targets of its fraction of their paths / path length.
        """
        path_counts = self._summed(self._levels == level)
        rows = self._rows
        flows = np.bincount(
            self._row_numbers, path_counts[self._cells] * self._values, len(rows)
        )
        has_flow = (flows > 0) & rows["sender"].is_valid().to_numpy()
        scaled_flows = np.outer(flows[has_flow], [level, level + 0.5])
        tile, _, *edge_columns, _, _ = rows.filter(has_flow).columns
        list_columns = from_matrix(np.zeros(scaled_flows.shape, np.int32)), from_matrix(
            scaled_flows
        )
        contributions = pa.table(
            [tile, np.full(len(scaled_flows), _CREDIT), *edge_columns, *list_columns],
            _MESSAGE_COLUMNS,
        )

        cells = np.flatnonzero(path_counts * level)
        dependencies = self._weights[cells // self._width] / (
            level * path_counts[cells]
        )
        dependencies += self._summed(self._levels == _MESSAGE)[cells]
        return [contributions, self._sent(self._by_vertex(cells, dependencies))]

    def _summed(self, row_mask: np.ndarray) -> np.ndarray:
        value_mask = row_mask[self._row_numbers]
        return np.bincount(
            self._cells[value_mask],
            self._values[value_mask],
            len(self._vertices) * self._width,
        )

    def _by_vertex(self, cells: np.ndarray, values: np.ndarray) -> pa.Table:
        offsets = np.searchsorted(
            cells, np.arange(len(self._vertices) + 1) * self._width
        )
        list_columns = (
            pa.ListArray.from_arrays(offsets, items)
            for items in ((cells % self._width).astype(np.int32), values)
        )
        return pa.table([self._weights, *list_columns], _MESSAGE_COLUMNS[-3:])

    def _sent(self, payloads: pa.Table) -> pa.Table:
        """Build a message for every arc whose sending vertex has at least one source."""
        is_active = (
            pc.list_value_length(payloads["sources"]).to_numpy()[self._senders] > 0
        )
        headers = self._arcs.filter(is_active).select(
            ["target", "kind", "neighbor", "vertex"]
        )
        return pa.table(
            [*headers.columns, *payloads.take(self._senders[is_active]).columns],
            _MESSAGE_COLUMNS,
        )
