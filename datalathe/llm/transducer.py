"""Byte-pair encoding (BPE) as a finite-state transducer from bytes to tokens, plus a streaming decoder.

Merges on one side of a final token boundary never affect the other side. The encoding of any continuation of the input
therefore starts with the encoding of a prefix of that input, followed by a token that starts with the remaining bytes.
These prefixes are the active paths of a nondeterministic transducer. The determinised transducer (Mohri 1997) emits the
tokens common to all paths and keeps the pending bytes as its state. The maximum lookahead depends only on the merge
rules (Berglund and van der Merwe 2023) and is usually one or two tokens.

The full transducer is too large to precompute, so transitions are built lazily on first use.
"""

import base64
from array import array
from collections.abc import Iterable
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np

from datalathe.llm.arrays import lengths_to_offsets, ranges
from datalathe.llm.texts import Texts

# The transition cache is reset once it exceeds this size. This bounds memory usage without affecting results.
MAX_TRANSITIONS = 600_000

_END = 256
_FEW_PIECES = 32
_SLOT_BITS = 21
_NO_MERGE = 1 << 62
# Well-formed UTF-8 sequences per the Unicode standard, as (lead byte range, continuation byte ranges).
_TAIL = range(0x80, 0xC0)
_UTF8_SEQUENCES = [
    (range(0xC2, 0xE0), (_TAIL,)),
    (range(0xE0, 0xE1), (range(0xA0, 0xC0), _TAIL)),
    (range(0xE1, 0xED), (_TAIL, _TAIL)),
    (range(0xED, 0xEE), (range(0x80, 0xA0), _TAIL)),
    (range(0xEE, 0xF0), (_TAIL, _TAIL)),
    (range(0xF0, 0xF1), (range(0x90, 0xC0), _TAIL, _TAIL)),
    (range(0xF1, 0xF4), (_TAIL, _TAIL, _TAIL)),
    (range(0xF4, 0xF5), (range(0x80, 0x90), _TAIL, _TAIL)),
]
_EXPECTED_AFTER = {
    lead: continuations for leads, continuations in _UTF8_SEQUENCES for lead in leads
}


class Vocabulary:
    """Byte-level BPE vocabulary. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks

    @classmethod
    def parse(cls, content: bytes) -> "Vocabulary":
        """Parse a rank file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in content.splitlines() if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @cached_property
    def spellings(self) -> dict[int, bytes]:
        """Mapping from token id to token bytes."""
        return {rank: token for token, rank in self.ranks.items()}

    @cached_property
    def beginnings(self) -> frozenset[bytes]:
        """The non-empty proper prefixes of all tokens."""
        return frozenset(
            token[:length] for token in self.ranks for length in range(1, len(token))
        )

    def merge(self, data: bytes) -> list[bytes]:
        """Tokenise a short byte string by applying BPE merges directly, lowest rank first and leftmost on ties."""
        parts = [data[index : index + 1] for index in range(len(data))]
        get_rank = self.ranks.get
        ranks = [get_rank(left + right, _NO_MERGE) for left, right in pairwise(parts)]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
            del ranks[index]
            if index:
                ranks[index - 1] = get_rank(parts[index - 1] + parts[index], _NO_MERGE)
            if index < len(ranks):
                ranks[index] = get_rank(parts[index] + parts[index + 1], _NO_MERGE)
        return parts


class Transducer:
    """Lazily built BPE transducer. Transitions are cached under the key ``state * 512 + symbol``."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._restart()

    @property
    def lookahead(self) -> int:
        """The maximum number of pending bytes in any state built so far."""
        return max(map(len, self._undecided))

    def run(self, pieces: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-piece offsets. Encoding is vectorised across pieces, one symbol per step."""
        if len(self._targets) > MAX_TRANSITIONS:
            self._restart()
        symbols = np.insert(pieces.data.astype(np.int64), pieces.bounds[1:], _END)
        offsets = pieces.bounds + np.arange(len(pieces) + 1)
        transition_ids = np.zeros(len(symbols), np.int64)
        positions = offsets[:-1]
        states = np.zeros(len(pieces), np.int64)
        while len(positions) > _FEW_PIECES:
            transition_ids[positions] = transitions = self._follow(
                states << 9 | symbols[positions]
            )
            active = np.flatnonzero(symbols[positions] != _END)
            positions = positions[active] + 1
            states = np.asarray(self._targets)[transitions[active]]
        for start, state in zip(positions.tolist(), states.tolist()):
            end = offsets[np.searchsorted(offsets, start, side="right")]
            for position, symbol in enumerate(symbols[start:end].tolist(), start):
                transition_ids[position] = transition = self._transition(
                    state << 9 | symbol
                )
                state = self._targets[transition]

        starts, ends = (
            np.asarray(self._output_bounds)[transition_ids + shift] for shift in (0, 1)
        )
        return (
            np.asarray(self._outputs)[ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts)[offsets],
        )

    def _restart(self) -> None:
        self._states, self._undecided = {b"": 0}, [b""]
        # Hash table of transitions, chained through ``_next``. Transition 0 is the sentinel that ends every chain.
        self._slots, self._keys, self._next = (
            array("i", [0]) * (1 << _SLOT_BITS),
            array("q", [-1]),
            array("i", [0]),
        )
        self._targets, self._outputs, self._output_bounds = (
            array("q", [0]),
            array("i"),
            array("i", [0, 0]),
        )
        self._path = lru_cache(1 << 14)(self._vocabulary.merge)

    def _follow(self, keys: np.ndarray) -> np.ndarray:
        """Look up the transitions for ``keys`` with a vectorised hash chain traversal, building any missing ones."""
        transitions = np.asarray(self._slots)[_hash_slot(keys)]
        unmatched = np.flatnonzero(np.asarray(self._keys)[transitions] != keys)
        while len(unmatched):
            transitions[unmatched] = next_ids = np.asarray(self._next)[
                transitions[unmatched]
            ]
            unmatched = unmatched[
                (next_ids > 0) & (np.asarray(self._keys)[next_ids] != keys[unmatched])
            ]
        missing = np.flatnonzero(transitions == 0)
        transitions[missing] = [self._transition(key) for key in keys[missing].tolist()]
        return transitions

    def _transition(self, key: int) -> int:
        transition = head = self._slots[_hash_slot(key)]
        while transition and self._keys[transition] != key:
            transition = self._next[transition]
        if not transition:
            tokens, pending = self._determinise(self._undecided[key >> 9], key & 511)
            if pending not in self._states:
                self._states[pending] = len(self._undecided)
                self._undecided.append(pending)
            transition = self._slots[_hash_slot(key)] = len(self._keys)
            self._keys.append(key)
            self._next.append(head)
            self._targets.append(self._states[pending])
            self._outputs.extend(map(self._vocabulary.ranks.__getitem__, tokens))
            self._output_bounds.append(len(self._outputs))
        return transition

    def _determinise(self, pending: bytes, symbol: int) -> tuple[list[bytes], bytes]:
        """Consume one symbol and return the token prefix common to all active paths, plus the remaining bytes."""
        if symbol == _END:
            return self._path(pending), b""
        data = pending + bytes([symbol])
        common_prefix = self._vocabulary.merge(data)
        for start in range(len(data)):
            if common_prefix and data[start:] in self._vocabulary.beginnings:
                path = self._path(data[:start])
                while common_prefix != path[: len(common_prefix)]:
                    common_prefix.pop()
        return common_prefix, data[sum(map(len, common_prefix)) :]


class StreamDecoder:
    """Incremental decoder from token ids to text. A character that spans tokens is buffered until it is complete.

    Unknown ids and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._spellings = vocabulary.spellings
        self._held = b""

    def feed(self, ids: Iterable[int]) -> str:
        """Decode the next token ids, buffering any incomplete trailing character."""
        get_token_bytes = self._spellings.get
        replacement = "\N{REPLACEMENT CHARACTER}".encode()
        data = self._held + b"".join(
            [get_token_bytes(token_id, replacement) for token_id in ids]
        )
        complete_length = len(data) - _incomplete_utf8_length(data)
        self._held = data[complete_length:]
        return data[:complete_length].decode(errors="replace")

    def finish(self) -> str:
        """Flush any buffered bytes as text and reset the decoder for reuse."""
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")


def _hash_slot(keys: np.ndarray | int) -> np.ndarray | int:
    return (keys * 0x2545F4914F6CDD1D >> 40) & ((1 << _SLOT_BITS) - 1)


def _incomplete_utf8_length(data: bytes) -> int:
    """Return the length of the incomplete UTF-8 sequence at the end of ``data``, or 0 if there is none.

    Any lead byte resets the UTF-8 state machine, so only the last three bytes need to be scanned.
    """
    expected_ranges, length = (), 0
    for byte in data[-3:]:
        if expected_ranges and byte in expected_ranges[0]:
            expected_ranges = expected_ranges[1:]
            length = length + 1
        else:
            expected_ranges = _EXPECTED_AFTER.get(byte, ())
            length = 1
    return length if expected_ranges else 0
