"""Suffix sorting by prefix-free parsing (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun 2019).

A trigger is a short window whose rolling hash is below a threshold. A phrase runs from one trigger through the next, so
identical text is split into identical phrases wherever it occurs. Repetitive text then compresses to a dictionary of
distinct phrases and a parse, its sequence of phrase ranks. No phrase suffix longer than a trigger is a prefix of
another. Text suffixes can therefore be sorted by phrase suffix, with ties broken by the remaining suffix of the parse.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from datalathe.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    sort_order,
    suffix_ranks,
)
from datalathe.llm.texts import Texts

TRIGGER_BYTES = 8
TRIGGER_SPACING = 16
_COMPARE_BATCH_SIZE = 1 << 22


@dataclass(frozen=True)
class Parse:
    """The phrases of a batch of texts, as byte spans. ``bounds`` holds each text's offsets into the phrase arrays.

    ``is_whole`` flags phrases with a trigger at both ends. Only these are parsed the same way wherever they occur.
    """

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    is_whole: np.ndarray

    @classmethod
    def of(
        cls, texts: Texts, hashes: RollingHash, spacing: int = TRIGGER_SPACING
    ) -> "Parse":
        """Split texts about every ``spacing`` bytes. A text's first and last phrases extend to its boundaries."""
        lengths = np.diff(texts.bounds)
        window_hashes = hashes.windows(TRIGGER_BYTES)
        is_phrase_start = np.zeros(len(texts.data), bool)
        is_phrase_start[: len(window_hashes)] = window_hashes < (1 << 64) // spacing
        tail_lengths = np.minimum(lengths, TRIGGER_BYTES - 1)
        is_phrase_start[ranges(texts.bounds[1:] - tail_lengths, tail_lengths)] = False
        is_trigger = is_phrase_start.copy()
        is_phrase_start[texts.bounds[:-1][lengths > 0]] = True
        starts = np.flatnonzero(is_phrase_start)
        bounds = np.searchsorted(starts, texts.bounds)
        ends = np.roll(starts, -1) + TRIGGER_BYTES
        last_phrase_ids = bounds[1:][lengths > 0] - 1
        is_whole = is_trigger[starts]
        ends[last_phrase_ids], is_whole[last_phrase_ids] = (
            texts.bounds[1:][lengths > 0],
            False,
        )
        return cls(starts, ends, bounds, is_whole)


def sorted_suffixes(texts: Texts, depth: int) -> np.ndarray:
    """Return the start positions of suffixes at least ``depth`` bytes long, sorted by their first ``depth`` bytes."""
    # Use longer phrases than the default: each repeats a trigger, and sorting the dictionary bytes dominates the cost.
    parse = Parse.of(texts, RollingHash(texts.data), 3 * TRIGGER_SPACING)
    lengths = parse.ends - parse.starts
    phrases = (
        Texts(texts.data[ranges(parse.starts, lengths)], lengths_to_offsets(lengths))
        .to_arrow()
        .dictionary_encode()
    )
    dictionary = Texts.of(phrases.dictionary)
    dictionary_offsets = dictionary.bounds[phrases.indices.to_numpy()]
    dictionary_ranks = suffix_ranks(dictionary.data, dictionary.bounds, depth)
    next_suffix_ranks = np.roll(
        suffix_ranks(dictionary_ranks[dictionary_offsets], parse.bounds, depth) + 1, -1
    )
    next_suffix_ranks[parse.bounds[1:][np.diff(parse.bounds) > 0] - 1] = 0

    positions = ranges(
        texts.bounds[:-1], np.maximum(np.diff(texts.bounds) - depth + 1, 0)
    )
    phrase_ids = offsets_to_segment_ids(np.append(parse.starts, len(texts.data)))[
        positions
    ]
    phrase_suffix_ranks = dictionary_ranks[
        positions + (dictionary_offsets - parse.starts)[phrase_ids]
    ]
    return positions[
        sort_order(
            phrase_suffix_ranks * (len(next_suffix_ranks) + 1)
            + next_suffix_ranks[phrase_ids]
        )
    ]


def repeated_positions(texts: Texts, length: int) -> np.ndarray:
    """Return the start positions of repeated ``length``-byte substrings, in ascending order.

    Suffixes that share a prefix are adjacent once sorted, so only neighbors need to be compared.
    """
    order = sorted_suffixes(texts, length)
    is_repeated = np.zeros(len(texts.data), bool)
    left_starts, right_starts = order[:-1], order[1:]
    for offset in {length - 1, length * 7 // 8, 0}:
        matches = np.flatnonzero(
            texts.data[left_starts + offset] == texts.data[right_starts + offset]
        )
        left_starts = left_starts[matches]
        right_starts = right_starts[matches]
    batch_size = _COMPARE_BATCH_SIZE // length + 1
    for batch_start in range(0, len(left_starts), batch_size):
        windows = sliding_window_view(texts.data, length)
        left = left_starts[batch_start:][:batch_size]
        right = right_starts[batch_start:][:batch_size]
        is_equal = (windows[left] == windows[right]).all(axis=1)
        is_repeated[left[is_equal]] = is_repeated[right[is_equal]] = True
    return np.flatnonzero(is_repeated)
