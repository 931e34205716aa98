"""Build a trie of shared conversation prefixes and count the tokens saved by computing each prefix only once.

Conversations are encoded as paths of digests and globally sorted, so every subtree is a contiguous range of rows and a
hot prefix simply spans many partitions. Each task aggregates its rows bottom-up: at each depth, it merges the
conversations ending there with the nodes carried up from the level below, drops the last turn, and regroups by the
remaining prefix. This finds the nodes and computes their subtree totals in a single pass.

Only nodes on a partition's first and last path can have conversations in other partitions. These nodes stay open: the
task emits both boundary paths with their partial aggregates, and a much smaller number of tasks merges them the same
way. The number of shuffles is therefore independent of the trie's depth and shape.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    left,
    lit,
    octet_length,
    regexp_count,
    sha2,
    struct,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from datalathe.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    run_start_mask,
    offsets_to_segment_ids,
    ranges,
)
from datalathe.llm.frames import Columns, with_batch_columns, map_batches
from datalathe.llm.texts import Texts
from datalathe.operators.joins import lookup_join
from datalathe.runtime import scratch_table, default_partition_count

DIGEST_BYTES = 16
# Number of tasks whose open paths are merged by one task in the next round.
FAN_IN = 500

# Fields of a node's partial aggregate (an element of ``arrivals``): the minimum conv_id, followed by sums.
_TOTALS = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
_SMALLEST, _MEMBERS, _CHILDREN, _LEAVES, _SAVED = range(len(_TOTALS))
_NOTHING = [np.iinfo(np.int64).max, 0, 0, 0, 0]
_ARRIVAL = ", ".join(f"{name} LONG" for name in ["depth", *_TOTALS])
_PATH = f"path BINARY, words ARRAY<LONG>, arrivals ARRAY<STRUCT<{_ARRIVAL}>>"
_NODE = f"node BINARY, parent BINARY, parent_conv_id LONG, n_words LONG, {_ARRIVAL}"


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one row per distinct prefix in ``nodes``, and each ``conv_id``'s terminal ``node`` in ``endings``.

    ``node`` and ``parent`` are digests of the turns alone, so they can be used as prefix cache keys. Each node records
    its ``depth``, the word count of its last turn (``n_words``), its minimum ``conv_id`` and that of its parent
    (``parent_conv_id``), its conversation count (``n_convs``) and ``n_children``. ``n_leaves`` and ``saved_tokens``
    cover its subtree, including the node itself; each node saves ``n_words * (n_convs - 1)`` tokens.
    """

    nodes: DataFrame
    endings: DataFrame

    def signed_nodes(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a digest of the sorted, comma-joined ids that end at each node.

        The ids are sorted and serialized in parallel. SHA-256 is sequential, so each node's runs of ids are then
        streamed through a single task, which holds one batch in memory at a time.
        """
        sorted_endings = self.endings.repartitionByRange(
            "node", "conv_id"
        ).sortWithinPartitions("node", "conv_id")
        runs = map_batches(
            sorted_endings, _serialize_id_runs, "node BINARY, first LONG, ids BINARY"
        )
        sorted_runs = runs.repartition("node").sortWithinPartitions("node", "first")
        digests = sorted_runs.mapInArrow(
            _hash_id_runs, "node BINARY, ends_sha256 STRING"
        )
        return self.nodes.join(digests, "node", "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> PrefixTrie:
    """Build the trie from ``turns`` (conv_id, turn, role, text). ``conversations`` may add ids that have no turns.

    Turns are compared by a SHA-256 digest of role and text, truncated to 128 bits, so the texts are never shuffled,
    regardless of length. Words are runs of characters other than ASCII whitespace. Each task needs a few hundred bytes
    of memory per turn of the longest conversation.

    A null role or text is treated as empty. Null turn numbers sort first, ties are broken by digest, and duplicate
    rows count as repeated turns. Rows with a null ``conv_id`` are dropped, and extra columns are ignored. The root has
    depth 0 and no parent. If there are no conversations, the trie has no nodes.
    """
    paths = scratch_table(_build_paths(turns, conversations))
    initial_totals = "named_struct('depth', size(words) - 1L, 'conv_id', conv_id, 'n_convs', 1L, {})".format(
        ", ".join(f"'{name}', 0L" for name in _TOTALS[_CHILDREN:])
    )
    rows = paths.selectExpr("path", "words", f"array({initial_totals}) AS arrivals")
    closed_dfs = []
    n_partitions = max(2, default_partition_count(turns.sparkSession))
    while True:
        aggregated = scratch_table(_aggregate_nodes_by_partition(rows, n_partitions))
        closed_dfs.append(aggregated.where("closed IS NOT NULL").select("closed.*"))
        if n_partitions == 1:
            break
        rows = aggregated.where("open IS NOT NULL").select("open.*")
        n_partitions = -(-n_partitions // FAN_IN)

    nodes = reduce(DataFrame.union, closed_dfs)
    is_unresolved = expr("depth > 0 AND parent_conv_id IS NULL")
    parents = nodes.where("was_open").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    resolved = lookup_join(
        nodes.where(is_unresolved).drop("parent_conv_id"), parents, ["parent"]
    )
    endings = paths.select(
        substring("path", -DIGEST_BYTES, DIGEST_BYTES).alias("node"), "conv_id"
    )
    return PrefixTrie(
        nodes.where(~is_unresolved).unionByName(resolved).drop("was_open"), endings
    )


def _build_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return each conversation's ``path`` (prefix digests from the root down) and ``words`` (word count per node)."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    digest = unhex(
        left(
            sha2(concat_ws(":", octet_length(role), role, text), 256),
            lit(2 * DIGEST_BYTES),
        )
    )
    turn = struct(
        "turn",
        digest.alias("digest"),
        regexp_count(text, lit(r"\S+")).cast("long").alias("words"),
    )
    rows = turns.select(col("conv_id").cast("long"), turn.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(
            conversations.select(col("conv_id").cast("long")), allowMissingColumns=True
        )
    grouped = (
        rows.where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(expr("sort_array(collect_list(said)) said"))
    )

    def chain_digests(batch: pa.RecordBatch) -> Columns:
        def hash_step(prefix_digest: bytes, turn_digest: bytes) -> bytes:
            return hashlib.sha256(prefix_digest + turn_digest).digest()[:DIGEST_BYTES]

        root = bytes(DIGEST_BYTES)
        return {
            "path": [
                b"".join(accumulate(row, hash_step, initial=root))
                for row in batch["digest"].to_pylist()
            ]
        }

    turn_arrays = grouped.selectExpr(
        "conv_id", "said.digest", "array_prepend(said.words, 0L) AS words"
    )
    return with_batch_columns(
        turn_arrays, chain_digests, "path BINARY", passing=["conv_id", "words"]
    )


def _aggregate_nodes_by_partition(rows: DataFrame, n_tasks: int) -> DataFrame:
    """Aggregate paths into ``closed`` nodes and ``open`` paths. A single task sees all rows and closes every node."""
    schema = StructType.fromDDL(
        f"closed STRUCT<{_NODE}, was_open BOOLEAN>, open STRUCT<{_PATH}>"
    )
    arrow_schema = to_arrow_schema(schema)

    def to_output_batch(name: str, columns: Columns) -> pa.RecordBatch:
        values = pa.RecordBatch.from_pydict(
            columns, pa.schema(arrow_schema.field(name).type)
        ).to_struct_array()
        nulls = {
            field.name: pa.nulls(len(values), field.type) for field in arrow_schema
        }
        return pa.RecordBatch.from_pydict(nulls | {name: values}, arrow_schema)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        open_paths = None
        for batch in filter(len, batches):
            carryover = (
                [pa.RecordBatch.from_pydict(open_paths, batch.schema)]
                if open_paths
                else []
            )
            nodes, open_paths = _aggregate_nodes(
                pa.concat_batches([*carryover, batch]), has_neighbors=True
            )
            yield to_output_batch("closed", nodes)
        if open_paths and n_tasks > 1:
            yield to_output_batch("open", open_paths)
        elif open_paths:
            yield to_output_batch(
                "closed",
                _aggregate_nodes(pa.record_batch(open_paths), has_neighbors=False)[0],
            )

    # The second partition key lets identical conversations spread across partitions.
    df = (
        rows.repartitionByRange(n_tasks, "path", expr("arrivals[0].conv_id"))
        if n_tasks > 1
        else rows.repartition(1)
    )
    return df.sortWithinPartitions("path").mapInArrow(aggregate_partition, schema)


def _aggregate_nodes(
    rows: pa.RecordBatch, has_neighbors: bool
) -> tuple[Columns, Columns]:
    """Return the closed nodes of sorted paths, and the first and last path with their open nodes' partial aggregates.

    An entry is a partial aggregate contributing to a node. Its position is the index of its first source row.
    """
    digests = Texts.of(rows["path"]).data.reshape(-1, DIGEST_BYTES)
    word_counts = rows["words"].flatten().to_numpy()
    sizes = pc.list_value_length(rows["words"]).to_numpy()
    starts = lengths_to_offsets(sizes)[:-1]
    prefix_lengths = _common_prefix_lengths(digests, starts, sizes)
    partials = np.column_stack(
        [field.to_numpy() for field in rows["arrivals"].flatten().flatten()]
    )
    by_depth = np.argsort(partials[:, 0], kind="stable")
    source_rows = offsets_to_segment_ids(
        lengths_to_offsets(pc.list_value_length(rows["arrivals"]).to_numpy())
    )[by_depth]
    depth_offsets = np.searchsorted(partials[by_depth, 0], np.arange(sizes.max() + 1))
    partials = partials[by_depth, 1:]

    first_rows, totals, levels, parents = source_rows[:0], partials[:0], [], []
    for depth in reversed(range(sizes.max())):
        new = slice(depth_offsets[depth], depth_offsets[depth + 1])
        n_carried = len(first_rows)
        positions = np.concatenate([first_rows, source_rows[new]])
        entries = np.concatenate([totals, partials[new]])
        order = np.argsort(positions, kind="stable")
        positions = positions[order]
        entries = entries[order]
        is_node_start = run_start_mask(positions) & (prefix_lengths[positions] <= depth)
        node_starts = np.flatnonzero(is_node_start)
        first_rows = positions[is_node_start]
        parents.append((np.cumsum(is_node_start) - 1)[order < n_carried])

        totals = np.add.reduceat(entries, node_starts)
        totals[:, _SMALLEST] = np.minimum.reduceat(entries[:, _SMALLEST], node_starts)
        was_open = np.logical_or.reduceat(
            (order >= n_carried) & (entries[:, _CHILDREN] > 0), node_starts
        )
        is_open = np.zeros(len(node_starts), bool)
        is_open[0] = has_neighbors and sizes[0] > depth
        is_open[-1] |= has_neighbors and sizes[-1] > depth
        totals[:, _LEAVES] += ~is_open & (totals[:, _CHILDREN] == 0)
        totals[:, _SAVED] += (
            ~is_open
            * (totals[:, _MEMBERS] - 1)
            * word_counts[starts[first_rows] + depth]
        )
        levels.append(
            (
                np.full(len(node_starts), depth),
                first_rows,
                totals.copy(),
                is_open,
                was_open,
            )
        )
        totals[:, _CHILDREN] = 1
        totals[is_open] = _NOTHING

    depths, first_rows, totals, is_open, was_open = map(np.concatenate, zip(*levels))
    level_starts = np.flatnonzero(run_start_mask(depths))
    parents = np.concatenate(
        [
            *(start + indices for start, indices in zip(level_starts, parents)),
            [len(depths) - 1],
        ]
    )
    counts = pa.record_batch([depths, *totals.T.copy()], ["depth", *_TOTALS])
    node_ids = Texts(
        digests.ravel(), DIGEST_BYTES * np.arange(len(digests) + 1)
    ).to_arrow()
    positions = starts[first_rows] + depths
    nodes = dict(zip(counts.column_names, counts.columns)) | {
        "node": node_ids.take(positions),
        "parent": node_ids.take(pa.array(positions - 1, mask=depths == 0)),
        "parent_conv_id": pa.array(
            totals[parents, _SMALLEST], mask=is_open[parents] | (depths == 0)
        ),
        "n_words": pa.array(word_counts[positions]),
        "was_open": pa.array(was_open),
    }
    pending = np.flatnonzero(is_open & (totals[:, _MEMBERS] > 0))
    pending = pending[np.argsort(first_rows[pending] > 0, kind="stable")]
    boundary_rows, lengths = np.unique(
        np.where(first_rows[pending] > 0, len(rows) - 1, 0), return_counts=True
    )
    open_paths = {name: rows[name].take(boundary_rows) for name in ("path", "words")}
    open_paths["arrivals"] = to_list_array(
        counts.take(pending).to_struct_array(), lengths_to_offsets(lengths)
    )
    return {name: column.filter(~is_open) for name, column in nodes.items()}, open_paths


def _common_prefix_lengths(
    digests: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the number of nodes each path shares with the previous path."""
    lengths = np.minimum(sizes[1:], sizes[:-1])
    is_equal = (
        digests[ranges(starts[1:], lengths)] == digests[ranges(starts[:-1], lengths)]
    ).all(axis=1)
    return np.append(
        0, np.diff(lengths_to_offsets(is_equal)[lengths_to_offsets(lengths)])
    )


def _serialize_id_runs(endings: pa.RecordBatch) -> Columns:
    run_starts = np.flatnonzero(
        run_start_mask(endings["node"].dictionary_encode().indices.to_numpy())
    )
    ids = to_list_array(
        endings["conv_id"].cast(pa.string()), np.append(run_starts, len(endings))
    )
    first_rows = endings.take(run_starts)
    return {
        "node": first_rows["node"],
        "first": first_rows["conv_id"],
        "ids": pc.binary_join(ids, ","),
    }


def _hash_id_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def finalize_digests(hashers: dict) -> pa.RecordBatch:
        digests = pa.array(
            [hasher.hexdigest() for hasher in hashers.values()], pa.string()
        )
        return pa.record_batch(
            {"node": pa.array(list(hashers), pa.binary()), "ends_sha256": digests}
        )

    hashers = {}
    for batch in filter(len, batches):
        for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if node in hashers:
                hashers[node].update(b"," + ids)
            else:
                hashers[node] = hashlib.sha256(ids)
        pending = hashers.popitem()
        yield finalize_digests(hashers)
        hashers = dict([pending])
    yield finalize_digests(hashers)
