"""Iterative message passing between numbered partitions, whose tasks exchange arrays instead of rows.

Two partitions that share keys each build a sorted list of them once. Later messages between them contain only the
values in that order, so no iteration has to shuffle, hash or sort keys.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# A message's destination is ``part`` and its source is ``peer``. This sentinel marks a partition's messages to itself.
SELF_PEER = -1


def apply_per_partition(
    df: DataFrame,
    num_partitions: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the rows of each ``part``.

    The result is partitioned by ``part``, so :func:`process_messages` does not need to shuffle it once it is cached.
    """
    result = (
        df.repartitionById(num_partitions, "part")
        .groupBy("part")
        .applyInArrow(func, schema)
    )
    return result.repartitionById(num_partitions, "part")


def process_messages(
    messages: DataFrame,
    layout: DataFrame,
    num_partitions: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str | StructType,
) -> DataFrame:
    """Cogroup the cached ``layout`` with ``messages`` by ``part`` and apply ``func`` to each group."""
    local = layout.toDF(*layout.columns)
    incoming = messages.toDF(*messages.columns).repartitionById(num_partitions, "part")
    return (
        local.groupBy("part")
        .cogroup(incoming.groupBy("part"))
        .applyInArrow(func, schema)
    )


def dense_row_ids(table: pa.Table) -> np.ndarray:
    """Return a dense, zero-based ID for each row. Equal rows get the same ID."""
    row_ids, *other_codes = (
        col.combine_chunks().dictionary_encode().indices.to_numpy()
        for col in table.columns
    )
    for codes in other_codes:
        row_ids = (
            pa.array(row_ids.astype(np.int64) * len(table) + codes)
            .dictionary_encode()
            .indices.to_numpy()
        )
    return row_ids


def factorize_keys(keys: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the distinct keys in ascending order, and each input row's int32 index into them."""
    row_ids = dense_row_ids(keys)
    representative_idx = np.zeros(row_ids.max(initial=-1) + 1, np.int64)
    representative_idx[row_ids] = np.arange(len(keys))
    distinct = keys.take(representative_idx)
    order = pc.sort_indices(
        distinct, [(name, "ascending") for name in keys.column_names]
    ).to_numpy()
    return distinct.take(order), np.argsort(order).astype(np.int32)[row_ids]
