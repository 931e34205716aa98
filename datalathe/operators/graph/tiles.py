"""Vectorized Pregel-style message passing, with one numeric message per vertex in each superstep.

Each vertex is owned by one partition. An edge is stored in the partition of one endpoint, where the other endpoint is
a mirror (the ``guest`` column). In a superstep, a partition sends each peer one array: the pre-aggregated messages for
vertices that the peer owns, followed by the messages from its own vertices that the peer mirrors. High-degree vertices
(hubs) are mirrored in their neighbours' partitions, which spreads their edges across all partitions.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from datalathe.functions.hashing import random_bucket
from datalathe.functions.parcels import from_parcel, to_parcel
from datalathe.operators.graph import messages
from datalathe.operators.graph.structure import Graph
from datalathe.operators.joins import lookup_join
from datalathe.operators.parts import (
    SELF_PEER,
    process_messages,
    apply_per_partition,
    factorize_keys,
)
from datalathe.runtime import cached, checkpoint, checkpoint_with_metrics

logger = logging.getLogger(__name__)

STEPS_PER_CHECKPOINT = 5
_LAYOUT_ARRAY_COLUMNS = [
    "holders",
    "guests",
    "guest_counts",
    "travellers",
    "traveller_counts",
]
_LAYOUT_SCHEMA = f"part INT, size LONG, vertices BINARY, {', '.join(f'{name} BINARY' for name in _LAYOUT_ARRAY_COLUMNS)}"
_MESSAGE_SCHEMA = "part INT, peer INT, active LONG, size LONG, data BINARY"


@dataclass(frozen=True)
class VertexProgram:
    """The computation applied to all vertices of a partition in each superstep.

    The state array has one row per field, starting with ``active``. ``send`` returns each vertex's message to its
    neighbours. ``combine`` reduces incoming messages from the identity value ``silence``, which also sets the dtype of
    all fields. ``update`` receives the state, the aggregated messages and the 1-based superstep number.
    """

    combine: np.ufunc
    silence: np.int64 | np.float64
    send: Callable[[np.ndarray], np.ndarray]
    update: Callable[[np.ndarray, np.ndarray, int], Sequence[np.ndarray]]


@dataclass(frozen=True)
class PartitionedGraph:
    """A graph's ``vertices`` with their degrees, and the cached ``layout`` of each of its partitions."""

    graph: Graph
    vertices: DataFrame
    vertex_count: int
    layout: DataFrame
    tile_count: int

    def until_quiet(
        self, initial_state: DataFrame, program: VertexProgram
    ) -> DataFrame:
        """Run ``program`` until no vertex is active, and return the checkpointed final state without ``active``.

        ``initial_state`` must have exactly one row per vertex: its key columns followed by its state fields.
        """
        keys = self.graph.vertex_key
        layout_arrays = self.layout.drop("vertices")
        fields = initial_state.columns[len(keys) :]

        def initialize(layout: pa.Table, rows: pa.Table) -> pa.Table:
            rows = rows.sort_by([(name, "ascending") for name in keys])
            return _Tile(layout, program).post(
                [rows[name].to_numpy() for name in fields]
            )

        def run_superstep(message_df: DataFrame, superstep: int) -> DataFrame:
            return process_messages(
                message_df,
                layout_arrays,
                self.tile_count,
                lambda layout, incoming: _Tile(layout, program).step(
                    incoming, superstep
                ),
                _MESSAGE_SCHEMA,
            )

        def decode_state(layout: pa.Table, state: pa.Table) -> pa.Table:
            values = _opened(state, program)[SELF_PEER].reshape(len(fields), -1)
            return pa.table(
                [*from_parcel(layout["vertices"][0]).columns, *values], [*keys, *fields]
            )

        assigned_state = initial_state.withColumn(
            "part", _vertex_partition_id(self.graph, "vertex", self.tile_count)
        )
        message_df = process_messages(
            assigned_state, layout_arrays, self.tile_count, initialize, _MESSAGE_SCHEMA
        )
        for superstep in count(1):
            message_df = run_superstep(message_df, superstep)
            if superstep % STEPS_PER_CHECKPOINT == 0:
                message_df, metrics = checkpoint_with_metrics(
                    message_df, active=expr("nvl(sum(active), 0)")
                )
                logger.info(
                    "%d vertices are still changing after %d steps",
                    metrics["active"],
                    superstep,
                )
                if not metrics["active"]:
                    break
        field_type = "double" if isinstance(program.silence, float) else "long"
        schema = initial_state.select(
            *keys, *(col(name).cast(field_type) for name in fields)
        ).schema
        states = message_df.filter(col("peer") == SELF_PEER)
        partition_vertices = self.layout.select("part", "vertices")
        return checkpoint(
            process_messages(
                states, partition_vertices, self.tile_count, decode_state, schema
            ).drop("active")
        )


@contextmanager
def tiles_of(graph: Graph) -> Iterator[PartitionedGraph]:
    """Yield a :class:`PartitionedGraph` scoped to the ``with`` block. Checkpoint any results needed after it exits."""
    with messages.looping_over(graph) as (
        graph,
        vertices,
        vertex_count,
        has_hubs,
        partition_count,
    ):
        by = list(graph.by)
        edges = graph.edges.selectExpr(
            *by, "low_vertex AS vertex", "high_vertex AS guest"
        )
        if has_hubs:
            hubs = vertices.filter(col("degree") > messages.NEIGHBORS_PER_SHARD)
            endpoints = (
                "nvl2(degree, guest, vertex) AS vertex",
                "nvl2(degree, vertex, guest) AS guest",
            )
            edges = lookup_join(edges, hubs, graph.vertex_key).selectExpr(
                *by, *endpoints
            )
        partition_id, peer_id = (
            _vertex_partition_id(graph, endpoint, partition_count)
            for endpoint in ("vertex", "guest")
        )
        assigned_edges = edges.withColumns({"part": partition_id, "peer": peer_id})
        routing_table = (
            assigned_edges.select(*by, "guest", "peer", "part")
            .toDF(*by, "vertex", "part", "peer")
            .distinct()
        )
        layout_rows = assigned_edges.unionByName(
            routing_table, allowMissingColumns=True
        )
        with cached(
            apply_per_partition(
                layout_rows,
                partition_count,
                lambda rows: _build_partition_layout(rows, by),
                _LAYOUT_SCHEMA,
            )
        ) as layout:
            yield PartitionedGraph(
                graph, vertices, vertex_count, layout, partition_count
            )


def _vertex_partition_id(graph: Graph, vertex_col: str, partition_count: int) -> Column:
    return random_bucket(*graph.by, vertex_col, buckets=partition_count).cast("int")


def _build_partition_layout(rows: pa.Table, by: list[str]) -> pa.Table:
    """Build a partition's layout: its sorted vertices, edge endpoint indices and routing table.

    ``holders`` and ``guests`` index each edge's local and mirrored endpoints. ``travellers`` indexes the local vertices
    that each peer mirrors.
    """
    vertices, vertex_indices = factorize_keys(rows.select([*by, "vertex"]))
    is_edge = rows["guest"].is_valid().to_numpy()
    peers = rows["peer"].to_numpy()
    mirrors, mirror_indices = factorize_keys(
        rows.select(["peer", *by, "guest"]).filter(is_edge)
    )
    routes = np.sort(peers[~is_edge].astype(np.int64) << 32 | vertex_indices[~is_edge])
    counts = [
        np.bincount(peer_ids, minlength=peers.max() + 1)
        for peer_ids in (mirrors["peer"].to_numpy(), routes >> 32)
    ]
    arrays = (
        vertex_indices[is_edge],
        mirror_indices,
        counts[0],
        routes & 0xFFFFFFFF,
        counts[1],
    )
    packed = {
        name: [array.astype(np.int32).tobytes()]
        for name, array in zip(_LAYOUT_ARRAY_COLUMNS, arrays)
    }
    return pa.table(
        {
            "part": rows["part"][:1],
            "size": [len(vertices)],
            "vertices": [to_parcel(vertices)],
        }
        | packed
    )


class _Tile:
    """Runs a vertex program on a single graph partition."""

    def __init__(self, layout: pa.Table, program: VertexProgram):
        self._rule = program
        self._number = layout["part"][0].as_py()
        self._size = layout["size"][0].as_py()
        arrays = (
            np.frombuffer(layout[name][0].as_buffer(), np.int32)
            for name in _LAYOUT_ARRAY_COLUMNS
        )
        (
            self._holders,
            self._guests,
            self._guest_counts,
            self._travellers,
            self._traveller_counts,
        ) = arrays

    def step(self, incoming: pa.Table, superstep: int) -> pa.Table:
        """Update the vertex state from the incoming messages and return the messages for the next superstep."""
        payloads = _opened(incoming, self._rule)
        aggregated = np.full(self._size, self._rule.silence)
        state = payloads.pop(SELF_PEER).reshape(-1, self._size)
        split_payloads = (
            np.split(payloads[peer], [self._traveller_counts[peer]])
            for peer in sorted(payloads)
        )
        partial_aggregates, mirror_messages = map(np.concatenate, zip(*split_payloads))
        self._combine(aggregated, self._travellers, partial_aggregates)
        self._combine(aggregated, self._holders, mirror_messages[self._guests])
        return self.post(self._rule.update(state, aggregated, superstep))

    def post(self, fields: Sequence[np.ndarray]) -> pa.Table:
        """Encode the outgoing messages: one to this partition with its vertex state, and one to each peer."""
        state = np.array(fields, type(self._rule.silence))
        outgoing = self._rule.send(state)
        partial_aggregates = np.full(self._guest_counts.sum(), self._rule.silence)
        self._combine(partial_aggregates, self._guests, outgoing[self._holders])
        aggregates_by_peer = np.split(partial_aggregates, self._guest_counts.cumsum())
        outgoing_by_peer = np.split(
            outgoing[self._travellers], self._traveller_counts.cumsum()
        )
        peers = np.flatnonzero(self._guest_counts + self._traveller_counts)
        payloads = [
            state.ravel(),
            *(
                np.append(aggregates_by_peer[peer], outgoing_by_peer[peer])
                for peer in peers
            ),
        ]
        return pa.table(
            {
                "part": np.int32([self._number, *peers]),
                "peer": np.int32([SELF_PEER] + [self._number] * len(peers)),
                "active": np.int64([np.count_nonzero(state[0])] + [0] * len(peers)),
                "size": [payload.nbytes for payload in payloads],
                # Bytes of the same significance are similar, so grouping them greatly improves compression.
                "data": [
                    pa.compress(
                        _transpose_bytes(payload, (-1, 8)), "zstd", asbytes=True
                    )
                    for payload in payloads
                ],
            }
        )

    def _combine(
        self, aggregates: np.ndarray, indices: np.ndarray, values: np.ndarray
    ) -> None:
        has_message = values != self._rule.silence
        self._rule.combine.at(aggregates, indices[has_message], values[has_message])


def _opened(incoming: pa.Table, program: VertexProgram) -> dict[int, np.ndarray]:
    """Decompress and decode the message payloads into arrays keyed by ``peer``."""
    rows = zip(
        incoming["peer"].to_pylist(), incoming["size"].to_pylist(), incoming["data"]
    )
    byte_planes = {
        peer: pa.decompress(data.as_buffer(), size, "zstd") for peer, size, data in rows
    }
    return {
        peer: _transpose_bytes(buffer, (8, -1)).view(type(program.silence))
        for peer, buffer in byte_planes.items()
    }


def _transpose_bytes(
    data: np.ndarray | pa.Buffer, shape: tuple[int, int]
) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(shape).T.flatten()
