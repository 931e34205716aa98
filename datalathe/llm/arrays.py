"""NumPy utilities for flattened ragged arrays. Segment ``i`` spans ``offsets[i]:offsets[i + 1]``."""

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15
# The multipliers of the SplitMix64 finaliser.
_MIXERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets, starting at 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and merge overlapping spans. Adjacent spans are not merged, since they may belong to different segments."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] >= max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Assign each matrix row a dense, zero-based integer code. Only equal rows share a code."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    packed_rows = pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    )
    return packed_rows.dictionary_encode().indices.to_numpy()


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers so that every output bit depends on every input bit."""
    hashes = (hashes ^ hashes >> 30) * _MIXERS[0]
    hashes = (hashes ^ hashes >> 27) * _MIXERS[1]
    return hashes ^ hashes >> 31


class RollingHash:
    """Constant-time Karp-Rabin hashing of any slice of a byte array. Only the high bits are well distributed."""

    def __init__(self, data: np.ndarray):
        powers, inverses = (
            np.cumprod(np.full(len(data) + 1, base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )
        self._inverses = inverses
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(powers[1:] * (data + np.uint16(1)), out=self._sums[1:])

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of each byte range from ``starts`` (inclusive) to ``ends`` (exclusive)."""
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``width`` bytes."""
        return self.between(slice(max(len(self._sums) - width, 0)), slice(width, None))


def sort_order(keys: np.ndarray) -> np.ndarray:
    """Return the stable argsort of non-negative integers."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    # Sorting keys with their index packed into the low bits is several times faster than argsort.
    return np.sort(
        keys.astype(np.int64, copy=False) << index_bits | np.arange(len(keys))
    ) & ((1 << index_bits) - 1)


def suffix_ranks(
    symbols: np.ndarray, offsets: np.ndarray, depth: float = np.inf
) -> np.ndarray:
    """Rank each suffix by the number of smaller suffixes, using prefix doubling (Manber and Myers 1993).

    A suffix stops at the end of its segment. Equal suffixes tie, and those sharing their first ``depth`` symbols may.
    """
    tied = np.arange(len(symbols))
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - tied
    keys = symbols.astype(np.int64) + 1
    prefix_length = 1
    rank_bits = len(symbols).bit_length()
    key_bits = int(keys.max(initial=1)).bit_length()
    while 2 * key_bits + rank_bits <= 63:
        keys = keys << key_bits | np.roll(keys, -prefix_length) * (
            suffix_lengths > prefix_length
        )
        key_bits = 2 * key_bits
        prefix_length = 2 * prefix_length

    ranks = np.zeros(len(symbols), np.int64)
    while True:
        order = sort_order(keys)
        tied = tied[order]
        is_run_start = run_start_mask(keys[order])
        positions = np.arange(len(order))
        prev_ranks = ranks[tied]
        group_starts = np.maximum.accumulate(positions * run_start_mask(prev_ranks))
        ranks[tied] = (
            prev_ranks + np.maximum.accumulate(positions * is_run_start) - group_starts
        )
        tied = tied.compress(~(is_run_start & np.roll(is_run_start, -1)))
        tied = tied.compress(suffix_lengths[tied] >= prefix_length)
        if prefix_length >= depth or not len(tied):
            return ranks
        next_ranks = (ranks.take(tied + prefix_length, mode="clip") + 1) * (
            suffix_lengths[tied] > prefix_length
        )
        keys = ranks[tied] << rank_bits | next_ranks
        prefix_length = 2 * prefix_length
