"""Approximate k-nearest-neighbour graph by NN-Descent: a neighbour's neighbours are likely neighbours too.

Initial candidates come from a few of each vector's nearest hash buckets. In each later iteration, a vector is assigned
to the group of each of its current neighbours, and a local join compares all members of a group (Dong, Charikar and Li
2011). One such assignment is a ``visit``, and its group key is the ``host``. An iteration replicates each vector once
per entry of its neighbour list, and compares it with about the square of that many others, regardless of table size.
Skewed groups are salted into random subgroups, with a new seed in every iteration.

Vectors with little structure would need ever more iterations, and longer lists, as the table grows. Once the iterations
have cost about as much as comparing all pairs, the search falls back to exact blockwise brute force, which needs no
per-vector replication.
"""

import logging
import math
from itertools import count as count_from
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from datalathe.functions.hashing import random_bucket
from datalathe.functions.parcels import to_parcel
from datalathe.functions.vectors import (
    row_blocks,
    group_rows_by_key,
    to_normalized_matrix,
)
from datalathe.operators.joins import apply_to_batch_pairs, lookup_join
from datalathe.operators.neighbors import (
    ProjectionHash,
    RecallCheck,
    best_in_meetings,
    distinct_vectors,
    ranked_neighbors,
)
from datalathe.operators.ordering import top_per_group
from datalathe.runtime import (
    checkpoint,
    checkpoint_with_metrics,
    scratch_table,
    default_partition_count,
)

logger = logging.getLogger(__name__)

# Neighbour lists start at this multiple of the requested count, and grow whenever recall improves too little.
LIST_FACTOR = 3
LIST_GROWTH = 1.5
# Minimum fraction of the gap to the target recall that an iteration should close.
LEAST_PROGRESS = 0.25
ENTRIES_PER_BUCKET_VISIT = 6
GROUP_FACTOR = 4
CANDIDATES_PER_TILE = 4_000_000
# A group assignment yields up to a full list of candidates, each costing about this many comparisons in a matrix
# product. LEAST_CANDIDATES is the minimum candidate budget per vector, however small the table.
COMPARISONS_PER_CANDIDATE = 333
LEAST_CANDIDATES = 1920
# Brute-force search: the vector elements per block, and the number of candidate vectors compared at a time.
VALUES_PER_BLOCK = 2_000_000
VECTORS_PER_MEETING = 512


class IterationStats(NamedTuple):
    """One iteration's list length, per-vector group assignments (``visits``) and compared ``pairs``, and recall."""

    list_length: int
    visits: float
    pairs: float
    recall: float


class NeighborGraph(NamedTuple):
    """Edges (``id``, ``neighbor_rank``, ``neighbor_id``, exact ``similarity``) and per-iteration statistics."""

    links: DataFrame
    rounds: list[IterationStats]


def build_neighbor_graph(
    vectors: DataFrame, count: int = 10, recall: float = 0.9, seed: int = 0
) -> NeighborGraph:
    """Find ``count`` neighbours for each (id, vector) row, or all other rows if there are fewer.

    Vectors are deduplicated before the search. Iteration continues until every neighbour list is full and a sample of
    vectors reaches the target ``recall`` with a margin of two standard errors. Vectors spread evenly over many
    dimensions need longer lists for that, or get their exact neighbours from a final brute-force pass.
    """
    vectors = vectors.select("id", "vector")
    points = scratch_table(distinct_vectors(vectors, count + 1))
    links = points.selectExpr("id", "id AS neighbor", "1D AS similarity")
    history = []
    if (size := points.count()) > 1:
        neighbors, history = _run_nn_descent(
            points.drop("ids"), size, count, recall, seed
        )
        links = links.union(
            top_per_group(
                neighbors, ["id"], [desc("similarity"), "neighbor"], count
            ).drop("rank")
        )
    links_with_ids = lookup_join(
        links, points.selectExpr("id AS neighbor", "ids"), ["neighbor"]
    )
    neighbor_lists = links_with_ids.groupBy("id").agg(
        collect_list(struct("ids", "similarity")).alias("found")
    )
    joined = lookup_join(
        vectors, points.join(neighbor_lists, "id").select("vector", "found"), ["vector"]
    )
    return NeighborGraph(
        ranked_neighbors(joined.select("id", inline("found")), count, skip_own_id=True),
        history,
    )


def _run_nn_descent(
    points: DataFrame, size: int, count: int, recall: float, seed: int
) -> tuple[DataFrame, list[IterationStats]]:
    """Return each point's neighbours as (``id``, ``neighbor``, ``similarity``) rows, and per-iteration statistics."""
    spark = points.sparkSession
    hasher = ProjectionHash.fit(points, size, seed=seed)
    check = RecallCheck.within(points, count, seed)
    length = LIST_FACTOR * count
    needs_seeds = True
    history = []
    links = points.selectExpr(
        "id", "id AS neighbor", "1D AS similarity", "0 AS rank"
    ).limit(0)
    for iter_seed in count_from(seed):
        num_candidates = (
            sum(stats.visits * stats.list_length for stats in history) + length**2
        )
        if history and num_candidates > max(
            LEAST_CANDIDATES, size / COMPARISONS_PER_CANDIDATE
        ):
            return _brute_force_neighbors(points, links, size, count), [
                *history,
                IterationStats(length, 0.0, size - 1.0, 1.0),
            ]
        visits = links.select("id", xxhash64("neighbor").alias("host")).union(
            points.select("id", xxhash64("id"))
        )
        if needs_seeds:
            buckets = hasher.buckets(
                spark, "vector", -(-length // ENTRIES_PER_BUCKET_VISIT)
            )
            visits = visits.union(points.select("id", explode(buckets)))
        thresholds = links.filter(col("rank") == length).selectExpr(
            "id", "similarity AS floor"
        )
        candidates, metrics = _local_join_candidates(
            points.join(thresholds, "id", "left"),
            scratch_table(visits),
            length,
            iter_seed,
        )
        merged = (
            candidates.union(links.drop("rank"))
            .repartition("id")
            .groupBy("id", "neighbor")
        )
        merged = merged.agg(F.max("similarity").alias("similarity"))
        links = scratch_table(
            top_per_group(merged, ["id"], [desc("similarity"), "neighbor"], length)
        )

        prev_recall = history[-1].recall if history else 0.0
        new_recall = check.recall(links)
        history.append(
            IterationStats(
                length, metrics["visits"] / size, metrics["pairs"] / size, new_recall
            )
        )
        logger.info("round %d: %s", len(history), history[-1])
        gap = check.aim(recall) - prev_recall
        if (
            new_recall >= check.aim(recall)
            and links.filter(col("rank") == min(count, size - 1)).count() == size
        ):
            return links.drop("rank"), history
        # Recall grows multiplicatively while it is low, so relative improvement also counts as progress.
        needs_seeds = gap <= 0 or new_recall - prev_recall <= LEAST_PROGRESS * min(
            gap, prev_recall
        )
        length = int(length * LIST_GROWTH) if needs_seeds else length


def _brute_force_neighbors(
    points: DataFrame, links: DataFrame, size: int, count: int
) -> DataFrame:
    """Compare all pairs and return links that include each point's ``count`` nearest neighbours.

    Tasks emit only candidates that meet the similarity threshold set by the point's existing ``links``.
    """
    cores = points.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.isqrt(2 * cores) + 1, size * len(points.first().vector) // VALUES_PER_BLOCK
    )
    thresholds = links.filter(col("rank") == count).selectExpr(
        "id", "similarity AS floor"
    )
    bucketed = points.join(thresholds, "id", "left").withColumn(
        "block", random_bucket("id", buckets=num_blocks).cast("int")
    )
    grouped = (
        bucketed.fillna({"floor": -2.0})
        .repartitionById(num_blocks, "block")
        .groupBy("block")
    )

    def serialize_block(block: pa.Table) -> pa.Table:
        return pa.table({"parcel": [to_parcel(block.sort_by("id"))]})

    def compare_blocks(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        query_idx = np.arange(len(queries))
        num_chunks = -(-len(candidates) // VECTORS_PER_MEETING)
        batches = (
            (query_idx, chunk)
            for chunk in np.array_split(np.arange(len(candidates)), num_chunks)
        )
        query_vecs = to_normalized_matrix(queries["vector"])
        candidate_vecs = to_normalized_matrix(candidates["vector"])
        rows, cols, scores = best_in_meetings(
            query_vecs, queries["floor"].to_numpy(), candidate_vecs, batches, count + 1
        )
        return pa.table(
            {
                "id": queries["id"].take(rows),
                "neighbor": candidates["id"].take(cols),
                "similarity": scores,
            }
        )

    blocks = checkpoint(grouped.applyInArrow(serialize_block, "parcel BINARY"))
    return apply_to_batch_pairs(
        blocks, blocks, compare_blocks, links.drop("rank").schema
    ).filter("id != neighbor")


def _local_join_candidates(
    points: DataFrame, visits: DataFrame, length: int, seed: int
) -> tuple[DataFrame, dict]:
    """Compare points that share a ``host``. Return candidates that meet the ``floor`` threshold, and cost metrics."""
    num_groups = ceil(col("count") / (GROUP_FACTOR * length))
    host_counts, metrics = checkpoint_with_metrics(
        visits.groupBy("host").count().withColumn("groups", num_groups),
        visits=F.sum("count"),
        pairs=expr("sum(count * (count - 1D) / groups / 2)"),
    )
    assignments = lookup_join(
        visits, host_counts.filter("groups > 1").drop("count"), ["host"]
    ).fillna({"groups": 1})
    salted_key = xxhash64(
        "host", random_bucket("id", "host", buckets=col("groups"), seed=seed)
    )
    num_tiles = max(
        default_partition_count(points.sparkSession),
        metrics["visits"] * length // CANDIDATES_PER_TILE,
    )
    tiled = assignments.select(
        "id",
        salted_key.alias("group"),
        pmod(salted_key, lit(num_tiles)).cast("int").alias("tile"),
    )
    tile_members = (
        tiled.repartition("id")
        .groupBy("id", "tile")
        .agg(collect_list("group").alias("groups"))
    )
    by_tile = (
        tile_members.join(points, "id")
        .repartitionById(num_tiles, "tile")
        .groupBy("tile")
    )
    schema = points.selectExpr("id", "id AS neighbor", "0D AS similarity").schema
    return (
        by_tile.applyInArrow(
            lambda tile: _top_neighbors_in_groups(tile, length), schema
        ),
        metrics,
    )


def _top_neighbors_in_groups(tile: pa.Table, length: int) -> pa.Table:
    """For each point in a tile, return the ``length`` most similar other points that share one of its ``groups``."""
    tile = tile.sort_by("id")
    unit_vecs = to_normalized_matrix(tile["vector"])
    thresholds = tile["floor"].fill_null(-2.0).to_numpy()
    groups = tile["groups"].combine_chunks()
    pairs = [np.zeros(0, np.int64)]
    similarities = [np.zeros(0)]
    for members in group_rows_by_key(
        groups.value_parent_indices().to_numpy(), groups.flatten().to_numpy()
    ).values():
        scores = unit_vecs[members] @ unit_vecs[members].T
        cutoffs = thresholds[members]
        np.fill_diagonal(scores, -3.0)
        if len(members) > length:
            cutoffs = np.maximum(
                cutoffs, np.partition(scores, -length, axis=1)[:, -length]
            )
        query_idx, neighbor_idx = np.nonzero(scores >= cutoffs[:, None])
        pairs.append(members[query_idx] * len(unit_vecs) + members[neighbor_idx])
        similarities.append(scores[query_idx, neighbor_idx])
    pairs, first_idx = np.unique(np.concatenate(pairs), return_index=True)
    query_idx, neighbor_idx = np.divmod(pairs, len(unit_vecs))
    neighbor_idx = neighbor_idx[
        np.argsort(
            4 * query_idx - np.concatenate(similarities)[first_idx], kind="stable"
        )
    ]
    is_top_k = (
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < length
    )
    query_idx = query_idx[is_top_k]
    neighbor_idx = neighbor_idx[is_top_k]
    exact = np.zeros(is_top_k.sum())
    # Recompute similarities row by row for determinism: a matrix product's rounding depends on its shape.
    for rows in row_blocks(len(query_idx), unit_vecs.shape[1]):
        exact[rows] = (unit_vecs[query_idx[rows]] * unit_vecs[neighbor_idx[rows]]).sum(
            axis=1
        )
    return pa.table(
        {
            "id": tile["id"].take(query_idx),
            "neighbor": tile["id"].take(neighbor_idx),
            "similarity": exact,
        }
    )
