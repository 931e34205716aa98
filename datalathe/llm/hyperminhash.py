"""HyperMinHash (Yu and Weber 2020): a MinHash sketch whose minima are stored as compact floating-point numbers.

The leading bits of a hash select one of 256 buckets. For the smallest hash in a bucket, a 16-bit register stores the
number of leading zeros in the remaining bits and the ten mantissa bits after the first set bit. To support LSH banding
of small sets, sketches are densified (Shrivastava 2017): an empty bucket borrows another bucket's register, following
a per-bucket probe order that is the same for all sketches.
"""

import math
from functools import cached_property

import numpy as np

from datalathe.llm.arrays import mix, run_start_mask

BUCKET_BITS = 8
REGISTERS = 1 << BUCKET_BITS
REGISTER_BYTES = 2
MANTISSA_BITS = 10
MAX_ZEROS = 31
BORROWED_FLAG = 1 << 15
# How far, in standard errors, an estimate may fall below the threshold and still be verified against the full sets.
ESTIMATE_MARGIN = 6


class Sketcher:
    """Builds HyperMinHash sketches from sets of hashes."""

    def registers(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the sketch of a non-empty set of 64-bit hashes, which must be sorted in ascending order."""
        minima = hashes[run_start_mask(hashes >> (64 - BUCKET_BITS))]
        buckets = (minima >> (64 - BUCKET_BITS)).astype(np.intp)
        remainders = np.ldexp((minima << BUCKET_BITS >> 11).astype(np.float64), -53)
        fractions, exponents = np.frexp(np.maximum(remainders, 0.5 ** (MAX_ZEROS + 1)))
        mantissas = np.ldexp(fractions - 0.5, MANTISSA_BITS + 1).astype(np.int32)
        encoded_minima = (-exponents << MANTISSA_BITS | mantissas).astype("<u2")
        registers = np.zeros(REGISTERS, "<u2")
        registers[buckets] = encoded_minima
        registers = (
            registers[self._lenders[buckets].min(axis=0) % REGISTERS] | BORROWED_FLAG
        )
        registers[buckets] = encoded_minima
        return registers

    @cached_property
    def _lenders(self) -> np.ndarray:
        """Random densification priorities, indexed by [source, target] bucket, with the source in the low bits."""
        priorities = (
            mix(np.arange(1, REGISTERS**2 + 1, dtype=np.uint64))
            .reshape(REGISTERS, REGISTERS)
            .astype(np.uint32)
        )
        return (
            priorities << BUCKET_BITS | np.arange(REGISTERS, dtype=np.uint32)[:, None]
        )


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate one set's Jaccard similarity to others: (matching registers - expected collisions) / occupied buckets."""
    is_occupied = sketch < BORROWED_FLAG
    n_matches = np.count_nonzero((other_sketches == sketch) & is_occupied, axis=1)
    n_occupied = np.count_nonzero(
        (other_sketches < BORROWED_FLAG) | is_occupied, axis=1
    )
    return (n_matches - expected_collisions(size, other_sizes)) / n_occupied


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum is approximately exponentially distributed. Two minima collide if they fall in the same
    quantization bin, and bins have equal width for all values with the same number of leading zeros.
    """
    rate = size / REGISTERS
    other_rates = other_sizes / REGISTERS
    edges = 0.5 ** np.arange(MAX_ZEROS + 2)
    joint_survival = np.exp(-np.outer(rate + other_rates, edges))
    collision_prob = (
        rate
        * other_rates
        / (rate + other_rates)
        * (np.diff(joint_survival) @ edges[1:])
        / (1 << MANTISSA_BITS)
    )
    return REGISTERS * collision_prob


def estimate_lower_bound(threshold: float) -> float:
    """Return the lowest plausible estimate for a pair whose true similarity is at least ``threshold``."""
    return (
        threshold
        - ESTIMATE_MARGIN * math.sqrt(threshold * (1 - threshold) / REGISTERS)
        - 1 / REGISTERS
    )


def band_width(threshold: float, miss_rate: float) -> int:
    """Return the most registers per LSH band that keep the false negative rate at ``threshold`` within ``miss_rate``."""
    widths = [
        width
        for width in range(1, 33)
        if (1 - threshold**width) ** (REGISTERS // width) <= miss_rate
    ]
    if not 0 < threshold <= 1 or not widths:
        raise ValueError(
            f"{REGISTERS} registers can't find similarity {threshold} with a miss rate of {miss_rate}"
        )
    return max(widths)
