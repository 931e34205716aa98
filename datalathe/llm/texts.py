"""Flat array representations of a batch of texts and their words, so tasks can avoid a Python loop over words."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from datalathe.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    mix,
    to_list_array,
    offsets_to_segment_ids,
    ranges,
)

# Lookup tables for ``bytes.translate`` that map word bytes to 1. Both treat all non-ASCII bytes as word bytes.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))

_BLANK, _LETTER, _SIGN = range(3)


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as concatenated UTF-8 bytes (``data``) and byte offsets (``bounds``)."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from an Arrow string or binary column, which must not contain nulls."""
        array = column.cast(pa.large_binary())
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return the texts as an Arrow binary array."""
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(self),
            [None, *map(pa.py_buffer, (self.bounds, self.data))],
        )

    def ascii_lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds)

    def marked(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that ``lookup_table`` maps to 1."""
        return np.frombuffer(self.data.tobytes().translate(lookup_table), bool)

    def characters(
        self, classify: Callable[[str], int], dtype: type = np.uint8
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the class of each character and the text offsets in characters. The texts must be valid UTF-8."""
        code_points = np.frombuffer(
            self.data.tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        counts = np.bincount(code_points)
        lookup_table = np.zeros(len(counts), dtype)
        distinct_code_points = np.flatnonzero(counts)
        lookup_table[distinct_code_points] = [
            classify(chr(code_point)) for code_point in distinct_code_points.tolist()
        ]
        return lookup_table[code_points], self.in_characters(self.bounds)

    def in_characters(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to character offsets."""
        return byte_offsets - np.searchsorted(
            np.flatnonzero(self.data >> 6 == 2), byte_offsets
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Return the texts with the given byte spans removed. Spans must be sorted, disjoint and each within one text."""
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(self.data)
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        return Texts(
            self.data[keep_mask],
            self.bounds
            - lengths_to_offsets(ends - starts)[np.searchsorted(starts, self.bounds)],
        )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch: ``ids`` index into ``vocabulary``; ``starts`` and ``ends`` are byte offsets."""

    ids: np.ndarray
    vocabulary: pa.LargeBinaryArray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, word_byte_table: bytes) -> "Words":
        """Split the texts into maximal runs of bytes that ``word_byte_table`` maps to 1."""
        return cls._cut(
            texts, texts.marked(word_byte_table), np.zeros(len(texts.data) + 1, bool)
        )

    @classmethod
    def tokens(cls, texts: Texts) -> "Words":
        """Tokenise into runs of word characters in any script. Every other symbol or newline is its own token."""
        is_lead_byte = texts.data >> 6 != 2
        byte_classes = texts.characters(_token_kind)[0][np.cumsum(is_lead_byte) - 1]
        is_boundary = np.append((byte_classes == _SIGN) & is_lead_byte, True)
        is_boundary[1:-1] |= byte_classes[1:] != byte_classes[:-1]
        return cls._cut(texts, byte_classes != _BLANK, is_boundary)

    @classmethod
    def _cut(
        cls, texts: Texts, is_word_byte: np.ndarray, is_boundary: np.ndarray
    ) -> "Words":
        is_boundary[texts.bounds] = True
        is_boundary[1:-1] |= is_word_byte[1:] != is_word_byte[:-1]
        starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
        ends = np.flatnonzero(is_word_byte & is_boundary[1:]) + 1
        encoded = (
            Texts(texts.data.compress(is_word_byte), lengths_to_offsets(ends - starts))
            .to_arrow()
            .dictionary_encode()
        )
        ids = encoded.indices.to_numpy().astype(np.intp)
        return cls(
            ids, encoded.dictionary, starts, ends, np.searchsorted(starts, texts.bounds)
        )

    @property
    def spellings(self) -> pa.StringArray:
        """The vocabulary as a string array."""
        return self.vocabulary.cast(pa.string())

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry that is stable across batches."""
        entries = Texts.of(self.vocabulary)
        return mix(
            RollingHash(entries.data).between(entries.bounds[:-1], entries.bounds[1:])
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one row of word IDs per sliding window of ``size`` words, and the row offsets of each text.

        A non-empty text with fewer than ``size`` words yields a single row, right-padded with -1.
        """
        lengths = np.diff(self.bounds)
        window_counts = np.where(lengths >= size, lengths - size + 1, lengths > 0)
        padded_starts = self.bounds[:-1] + size * np.arange(len(lengths))
        padded_ids = np.full(len(self.ids) + size * (len(lengths) + 1), -1, np.int32)
        padded_ids[ranges(padded_starts, lengths)] = self.ids
        return sliding_window_view(padded_ids, size)[
            ranges(padded_starts, window_counts)
        ], lengths_to_offsets(window_counts)

    def count_by(self, labels: pa.Array) -> pa.Table:
        """Return occurrence counts ``n`` grouped by ``label`` and ``word``. Texts with a null label are excluded."""
        encoded = labels.dictionary_encode()
        vocab_size = max(len(self.vocabulary), 1)
        keys = (
            encoded.indices.fill_null(-1)
            .to_numpy()
            .astype(np.int64)[offsets_to_segment_ids(self.bounds)]
            * vocab_size
            + self.ids
        )
        keys, counts = np.unique(keys[keys >= 0], return_counts=True)
        columns = [
            encoded.dictionary.take(keys // vocab_size),
            self.spellings.take(keys % vocab_size),
            counts,
        ]
        return pa.table(columns, ["label", "word", "n"])


def lookup_indices(
    values: pa.Array, value_set: pa.Array, missing: int = -1
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or ``missing`` if it is not found."""
    return pc.index_in(values, value_set).fill_null(missing).to_numpy().astype(np.int64)


def span_lists(
    starts: np.ndarray, ends: np.ndarray, text_offsets: np.ndarray
) -> pa.ListArray:
    """Group a batch's sorted spans into one list per text, with ``start`` and ``end`` relative to that text."""
    list_offsets = np.searchsorted(starts, text_offsets)
    text_starts = np.repeat(text_offsets[:-1], np.diff(list_offsets))
    return to_list_array(
        pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        ),
        list_offsets,
    )


def is_letter(character: str) -> bool:
    """Return whether a character is a Unicode letter or combining mark."""
    return unicodedata.category(character)[0] in "LM"


def _token_kind(character: str) -> int:
    if character.isalnum() or character == "_" or is_letter(character):
        return _LETTER
    return _BLANK if character.isspace() and character != "\n" else _SIGN
