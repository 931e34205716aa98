"""An FM-index (Ferragina and Manzini 2000) over integer sequences, with vectorized multi-pattern search."""

import numpy as np

from datalathe.llm.arrays import ranges, sort_order, suffix_ranks

SAMPLE_SPACING = 16
_SEPARATOR = 0


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros(len(bits) // 64 * 8 + 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self._words = packed.view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        masks = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & masks
        )


class WaveletTree:
    """A sequence stored as one bit vector per symbol bit, in the wavelet matrix layout (Claude et al. 2015).

    Each level stably partitions the symbols with zero bits first. Levels start at the least significant bit, so the
    last leaves the symbols sorted, and a traversal ends at a symbol's rank plus the count of all smaller symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels: list[tuple[BitVector, int]] = []
        for level in range(int(symbols.max(initial=0)).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append((BitVector(bits), len(bits) - np.count_nonzero(bits)))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the entries smaller than each symbol, plus the equal entries before its position (LF mapping).

        ``symbols`` defaults to the entries at ``positions``.
        """
        for level, (bits, n_zeros) in enumerate(self._levels):
            ones_before = bits.rank(positions)
            is_one = bits[positions] if symbols is None else symbols >> level & 1
            positions = np.where(is_one, n_zeros + ones_before, positions - ones_before)
        return positions


class FmIndex:
    """The Burrows-Wheeler transform of the sequences, stored in a wavelet tree, plus a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        self._bounds = offsets + np.arange(len(offsets))
        text = np.insert((symbols + 1).astype(np.int32), offsets[1:], _SEPARATOR)
        suffix_array = sort_order(suffix_ranks(text, self._bounds))
        self._alphabet = int(text.max(initial=0))
        self._transform = WaveletTree(text[suffix_array - 1])
        # Sample the start of every sequence so that locating a suffix never has to cross a separator.
        is_sampled = np.zeros(len(text), bool)
        is_sampled[::SAMPLE_SPACING] = is_sampled[self._bounds[:-1]] = True
        is_sampled = is_sampled[suffix_array]
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array.compress(is_sampled)

    def find(
        self, patterns: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and start position of every match.

        Pattern ``i`` is the first ``lengths[i]`` symbols of row ``i``. Matches never cross sequence boundaries.
        """
        low, high = self._search(patterns, lengths)
        positions = self._locate(ranges(low, high - low))
        separators_before = np.searchsorted(self._bounds, positions, side="right") - 1
        return (
            np.repeat(np.arange(len(patterns)), high - low),
            positions - separators_before,
        )

    def _search(self, patterns: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Find each pattern's suffix array interval using backward search."""
        intervals = np.repeat([[0], [self._bounds[-1]]], len(patterns), axis=1)
        is_unknown = (patterns < 0) | (patterns >= self._alphabet)
        intervals[
            :,
            (is_unknown & (np.arange(patterns.shape[1]) < lengths[:, None])).any(
                axis=1
            ),
        ] = 0
        for position in reversed(range(patterns.shape[1])):
            active = np.flatnonzero(
                (intervals[0] < intervals[1]) & (position < lengths)
            )
            intervals[:, active] = self._transform.descend(
                intervals[:, active], patterns[active, position] + 1
            )
        return intervals

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array ``rows`` to text positions by applying the LF mapping until a sample is reached."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.descend(rows[~is_sampled])
            steps = steps + 1
        return positions
