"""Helpers for vectors stored in array columns, including conversion to and from NumPy within tasks."""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_insert,
    array_max,
    array_min,
    array_repeat,
    concat,
    lit,
    size,
    transform,
    when,
)

from datalathe.functions.columns import ColumnOrName, array_literal, as_column

BLOCK_CELLS = 1 << 20
# Spark's higher-order functions are interpreted. Up to this many changed positions, code-generated slices are faster.
_SPLICED_POSITIONS = 4


def is_valid_vector(vector: ColumnOrName, dimensions: int) -> Column:
    """Return true if the array has exactly ``dimensions`` elements, all finite."""
    vector = as_column(vector)
    # array_contains returns null instead of false if the array has a null element.
    not_finite = (
        array_contains(vector, lit(value).cast("float"))
        for value in (math.nan, math.inf, -math.inf)
    )
    return (size(vector) == dimensions) & reduce(or_, not_finite).eqNullSafe(False)


def is_nonzero_vector(vector: ColumnOrName, dimensions: int) -> Column:
    """Return true if the vector is valid and not all zeros, so that cosine similarity is defined."""
    return is_valid_vector(vector, dimensions) & (
        (array_min(vector) != 0) | (array_max(vector) != 0)
    )


def shift_and_scale(
    vector: ColumnOrName, shifts: Sequence[float], scales: Sequence[float]
) -> Column:
    """Apply ``(value - shift) / scale`` element-wise."""
    vector = as_column(vector)
    changed_indices = [
        i for i, params in enumerate(zip(shifts, scales)) if params != (0, 1)
    ]
    if len(changed_indices) <= _SPLICED_POSITIONS:
        segments, start = [], 0
        for i in changed_indices:
            scaled = (vector[i] - shifts[i]) / scales[i]
            segments += [F.slice(vector, start + 1, i - start), array(scaled)]
            start = i + 1
        return concat(*segments, F.slice(vector, start + 1, len(shifts) - start))
    shift = array_literal(shifts, "double")
    scale = array_literal(scales, "double")
    return transform(vector, lambda value, i: (value - shift[i]) / scale[i])


def one_hot_vector(
    position: Column, width: int, element_type: str = "double"
) -> Column:
    """One-hot encode the 1-based ``position`` as a vector of length ``width``. Position 0 or null gives all zeros."""
    zero = lit(0).cast(element_type)
    one = lit(1).cast(element_type)
    one_hot = array_insert(array_repeat(zero, width - 1), position.cast("int"), one)
    return when(position > 0, one_hot).otherwise(array_repeat(zero, width))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64, copy=False)
        .reshape(len(vectors), -1)
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, np.ravel(matrix)
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Apply :func:`to_matrix` and scale each row to unit L2 norm."""
    return normalize_rows(to_matrix(vectors))


def group_rows_by_key(
    row_indices: np.ndarray, keys: np.ndarray
) -> dict[int, np.ndarray]:
    """Group row indices by key, preserving input order within each group."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys.tolist(), np.split(row_indices[order], starts[1:])))


def row_blocks(num_rows: int, cells_per_row: int) -> Iterator[slice]:
    """Split ``num_rows`` rows into slices that limit a task's working matrices to a few megabytes."""
    block_size = max(1, BLOCK_CELLS // max(1, cells_per_row))
    return (
        slice(start, min(start + block_size, num_rows))
        for start in range(0, num_rows, block_size)
    )


def top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` scores, breaking ties by lowest column index."""
    kth = max(0, scores.shape[1] - k)
    cutoff = np.partition(scores, kth, axis=1)[:, kth, None]
    above, tied = scores > cutoff, scores == cutoff
    return np.nonzero(
        above | tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
    )
