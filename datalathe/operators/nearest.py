"""Exact nearest neighbour join for low-dimensional points.

A k-d tree built on a sample partitions the space into cells with roughly equal point counts. Each query searches its
own cell first, and then only the other cells that are closer than its best match so far. Unlike a fixed grid sized to
the distance limit, this scales linearly in dense regions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from datalathe.functions.hashing import random_uniform
from datalathe.functions.kdtree import KdTree, squared_distances
from datalathe.functions.vectors import row_blocks, to_matrix
from datalathe.operators.joins import apply_to_tiles, tile
from datalathe.runtime import (
    checkpoint,
    checkpoint_with_metrics,
    default_partition_count,
)

POINTS_PER_CELL = 100_000
MAX_CELLS = 65_536
SAMPLE_PER_CELL = 32
POINTS_PER_LEAF = 32
QUERIES_PER_PASS = 1024


def nearest_within(
    queries: DataFrame, points: DataFrame, max_distance: float
) -> DataFrame:
    """Return the ``id``, nearest ``match_id`` and ``distance`` for each query with a point within ``max_distance``.

    Both inputs must have a unique ``id`` and finite ``features``. Ties go to the lowest ``match_id``. ``queries`` is
    read twice.
    """
    points, metrics = checkpoint_with_metrics(
        points.groupBy("features").agg(F.min("id").alias("match_id")), n=F.count("*")
    )
    unmatched = queries.select(
        "id",
        "features",
        lit(None).cast(points.schema["match_id"].dataType).alias("match_id"),
        lit(float(max_distance) ** 2).alias("squared"),
    )
    candidates = unmatched
    if metrics["n"]:
        cell_tree = _build_cell_tree(points, metrics["n"])
        points = checkpoint(_assign_to_cells(points, cell_tree, to_home=True))
        local_matches = checkpoint(
            _search_cells(
                checkpoint(_assign_to_cells(unmatched, cell_tree, to_home=True)), points
            )
        )
        candidates = local_matches.union(
            _search_cells(
                checkpoint(_assign_to_cells(local_matches, cell_tree, to_home=False)),
                points,
            )
        )
    best_matches = (
        candidates.filter("match_id IS NOT NULL")
        .groupBy("id")
        .agg(expr("min(struct(squared, match_id)) AS best"))
    )
    return best_matches.selectExpr(
        "id", "best.match_id", "sqrt(best.squared) AS distance"
    )


def _build_cell_tree(points: DataFrame, count: int) -> Broadcast:
    """Build the k-d tree of cells and broadcast its fields. ``MAX_CELLS`` bounds both the sample and the tree size."""
    cell_count = min(
        MAX_CELLS,
        max(4 * default_partition_count(points.sparkSession), count // POINTS_PER_CELL),
    )
    sample = points.filter(
        random_uniform("match_id") < cell_count * SAMPLE_PER_CELL / count
    ).toArrow()
    tree = KdTree.build(to_matrix(sample["features"]), SAMPLE_PER_CELL, is_sample=True)
    return points.sparkSession.sparkContext.broadcast(vars(tree))


def _assign_to_cells(rows: DataFrame, cell_tree: Broadcast, to_home: bool) -> DataFrame:
    """Assign each row to its containing ``cell`` if ``to_home`` is set.

    Otherwise, replicate the row to every other cell within its ``squared`` radius.
    """

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = KdTree(**cell_tree.value)
        for batch in filter(len, batches):
            features = to_matrix(batch["features"])
            cell_ids = tree.home(features)
            if to_home:
                yield batch.append_column("cell", pa.array(cell_ids))
            else:
                row_indices, nearby_cells = tree.near(
                    features, batch["squared"].to_numpy()
                )
                yield batch.take(row_indices).append_column(
                    "cell", pa.array(nearby_cells)
                ).filter(nearby_cells != cell_ids[row_indices])

    return rows.mapInArrow(
        assign_batches, rows.withColumn("cell", lit(None).cast("bigint")).schema
    )


def _search_cells(queries: DataFrame, points: DataFrame) -> DataFrame:
    tiles = tile(
        queries,
        points,
        ["cell"],
        ("id", "match_id"),
        4 * POINTS_PER_CELL,
        default_partition_count(queries.sparkSession),
    )
    return apply_to_tiles(tiles, _search_tile, queries.drop("cell").schema)


def _search_tile(queries: pa.Table, points: pa.Table) -> pa.Table:
    """Return each query with its nearest match in ``points`` within its ``squared`` radius, if there is one."""
    queries = queries.select(["id", "features", "match_id", "squared"])
    if not len(queries) or not len(points):
        return queries
    points = points.sort_by("match_id")
    positions = to_matrix(points["features"])
    query_positions = to_matrix(queries["features"])
    tree = KdTree.build(positions, POINTS_PER_LEAF)
    leaf_members = _leaf_members(tree, positions)
    best_sq_dists = queries["squared"].to_numpy().copy()
    nearest = np.full(len(queries), len(points))

    def update_nearest(rows: np.ndarray, leaves: np.ndarray) -> None:
        for block in row_blocks(len(rows), POINTS_PER_LEAF * positions.shape[1]):
            query_indices = rows[block]
            candidates = leaf_members[leaves[block]]
            sq_dists = squared_distances(
                query_positions[query_indices, None], positions[candidates]
            )
            min_sq_dists = sq_dists.min(axis=1)
            block_nearest = candidates[
                np.arange(len(query_indices)), sq_dists.argmin(axis=1)
            ]
            nearest[query_indices[min_sq_dists < best_sq_dists[query_indices]]] = len(
                points
            )
            np.minimum.at(best_sq_dists, query_indices, min_sq_dists)
            np.minimum.at(
                nearest,
                query_indices,
                np.where(
                    min_sq_dists == best_sq_dists[query_indices],
                    block_nearest,
                    len(points),
                ),
            )

    for rows in np.array_split(
        np.arange(len(queries)), len(queries) // QUERIES_PER_PASS + 1
    ):
        update_nearest(rows, tree.home(query_positions[rows]))
        row_indices, leaves = tree.near(query_positions[rows], best_sq_dists[rows])
        update_nearest(rows[row_indices], leaves)
    match_ids = points["match_id"].take(pa.array(nearest, mask=nearest == len(points)))
    return (
        queries.select(["id", "features"])
        .append_column("match_id", match_ids)
        .append_column("squared", [best_sq_dists])
    )


def _leaf_members(tree: KdTree, positions: np.ndarray) -> np.ndarray:
    """Return each node's point indices in ascending order, padded to a fixed width by repeating the last index."""
    leaf_ids = tree.home(positions)
    order = np.argsort(leaf_ids, kind="stable")
    sizes = np.bincount(leaf_ids, minlength=len(tree.cuts))
    end_offsets = np.cumsum(sizes)[:, None]
    return order[
        np.minimum(
            end_offsets - sizes[:, None] + np.arange(POINTS_PER_LEAF), end_offsets - 1
        )
    ]
