"""Detect and mask personal data (PII), using regexes for fixed formats and a sequence tagger for everything else.

The tagger is a skip-chain conditional random field (CRF), fitted on a bounded sample of annotated texts and broadcast.
The corpus is then tagged within each partition, without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, octet_length

from datalathe.functions.hashing import random_sort_key
from datalathe.llm.arrays import run_start_mask, offsets_to_segment_ids
from datalathe.llm.frames import (
    Columns,
    with_batch_columns,
    pack_passthrough,
    unpack_passthrough,
    valid_text,
)
from datalathe.llm.skip_chain import SkipChainField, TokenGraph
from datalathe.llm.texts import Texts, Words
from datalathe.runtime import broadcast_model

# The lookbehinds don't change what matches. They only prevent retrying a long run from each of its characters.
PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]+){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
SPAN_SCHEMA = (
    "STRUCT<kind STRING, start LONG, end LONG, probability DOUBLE, by_pattern BOOLEAN>"
)
MAX_TRAINING_BYTES = 16 << 20

_REQUIRED_CHAR = {"email": "@", "phone": "+"}
_EXAMPLES_PER_STEP = 100
_MIN_EXAMPLES_PER_WORD = 3


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF tagger. Label 0 means no personal data, and the other labels correspond to ``kinds``."""

    kinds: list[str]
    known_words: pa.Array
    common_words: pa.Array
    field: SkipChainField

    @classmethod
    def fit(cls, examples: pa.Table, epochs: int) -> "Tagger":
        """Fit a tagger on a small table of ``text`` and ``spans``."""
        kinds = sorted(
            {span["kind"] for spans in examples["spans"].to_pylist() for span in spans}
        )
        known_words, common_words = _build_vocabularies(
            Words.tokens(Texts.of(examples["text"]))
        )
        batches = []
        for batch in examples.to_batches(_EXAMPLES_PER_STEP):
            texts = Texts.of(batch["text"])
            tokens = Words.tokens(texts)
            token_starts = texts.in_characters(tokens.starts)
            text_offsets = texts.in_characters(texts.bounds)
            labels = np.zeros(len(token_starts), np.int64)
            for (text_start, text_end), spans in zip(
                pairwise(text_offsets), batch["spans"].to_pylist()
            ):
                for span in spans:
                    start, end = np.searchsorted(
                        token_starts,
                        np.clip(
                            text_start + [span["start"], span["end"]],
                            text_start,
                            text_end,
                        ),
                    )
                    labels[start:end] = kinds.index(span["kind"]) + 1
            batches.append((TokenGraph.of(tokens, known_words, common_words), labels))
        return cls(
            kinds,
            known_words,
            common_words,
            SkipChainField.fit(batches, len(known_words), len(kinds) + 1, epochs),
        )

    def tag(self, texts: Texts, min_probability: float) -> Iterator[tuple[int, tuple]]:
        """Yield ``(text index, span)`` for each run of tokens with the same predicted kind."""
        return self.tag_and_check(texts, min_probability)[0]

    def tag_and_check(
        self, texts: Texts, min_probability: float
    ) -> tuple[Iterator[tuple[int, tuple]], np.ndarray]:
        """Return the result of :meth:`tag` and a per-text flag indicating whether inference converged."""
        tokens = Words.tokens(texts)
        marginals, converged = self.field.infer(
            TokenGraph.of(tokens, self.known_words, self.common_words)
        )
        return self._runs(texts, tokens, marginals, min_probability), converged

    def _runs(
        self, texts: Texts, tokens: Words, marginals: np.ndarray, min_probability: float
    ) -> Iterator[tuple]:
        positions = np.flatnonzero(
            marginals[1:].max(axis=0, initial=-1) >= min_probability
        )
        if not len(positions):
            return
        kind_ids = marginals[1:, positions].argmax(axis=0)
        probabilities = marginals[1:, positions].max(axis=0)
        text_ids = np.searchsorted(tokens.bounds, positions, side="right") - 1
        offsets = np.array(
            [texts.bounds[text_ids], tokens.starts[positions], tokens.ends[positions]]
        )
        text_starts, token_starts, token_ends = texts.in_characters(offsets)
        is_run_start = (
            run_start_mask(kind_ids)
            | run_start_mask(text_ids)
            | run_start_mask(positions - np.arange(len(positions)))
        )
        for run_start, run_end in pairwise(
            [*np.flatnonzero(is_run_start), len(positions)]
        ):
            start = int(token_starts[run_start] - text_starts[run_start])
            end = int(token_ends[run_end - 1] - text_starts[run_start])
            probability = round(float(probabilities[run_start:run_end].mean()), 3)
            yield text_ids[run_start], (
                self.kinds[kind_ids[run_start]],
                start,
                end,
                probability,
                False,
            )


def fit_tagger(
    examples: DataFrame, max_examples: int = 5000, epochs: int = 8
) -> Tagger:
    """Fit a tagger on texts whose ``spans`` (kind, start, end, in code points) annotate all their personal data.

    Samples at most ``max_examples`` rows and raises ``ValueError`` if their text exceeds ``MAX_TRAINING_BYTES``. Null
    spans are ignored, and a tagger fitted without any annotations detects nothing.
    """
    valid_spans = F.filter(
        "spans", lambda span: span.kind.isNotNull() & (span.start < span.end)
    )
    rows = examples.select(valid_text(), coalesce(valid_spans, array()).alias("spans"))
    sample = rows.orderBy(random_sort_key("text", "spans")).limit(max_examples)
    if (sample.agg(F.sum(octet_length("text"))).first()[0] or 0) > MAX_TRAINING_BYTES:
        raise ValueError(
            f"{max_examples:,} examples hold more than {MAX_TRAINING_BYTES:,} bytes; draw fewer"
        )
    return Tagger.fit(sample.toArrow().combine_chunks(), epochs)


def find_personal_data(
    docs: DataFrame,
    tagger: Tagger,
    min_probability: float = 0.6,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each document's personal data ``spans``, and ``masked_text`` with a placeholder such as [EMAIL] for each.

    A span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``probability`` and a ``by_pattern``
    flag. Patterns detect email addresses, IPv4 addresses with octets up to 255, card numbers of 14 to 19 digits that
    pass the Luhn check, and international phone numbers of 10 to 15 digits. Pattern spans of different kinds may
    overlap. Tagger spans are added only if they overlap no pattern span. Spans are sorted by start, then by kind in the
    order listed here.

    A null text is treated as empty and has no spans. ``converged`` is false if the tagger's inference did not converge
    for the document, in which case its spans are based on the last iteration.
    """
    broadcast_tagger = broadcast_model(docs.sparkSession, tagger)

    def detect_and_mask(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].to_pylist()
        spans = [list(find_pattern_spans(text)) for text in texts]
        pattern_coverage = {}
        tagged_spans, converged = broadcast_tagger.value.tag_and_check(
            Texts.of(batch["text"]), min_probability
        )
        for text_id, span in tagged_spans:
            if text_id not in pattern_coverage:
                pattern_coverage[text_id] = _span_coverage(
                    spans[text_id], len(texts[text_id])
                )
            if not pattern_coverage[text_id][span[1] : span[2]].any():
                spans[text_id].append(span)
        for text_spans in spans:
            text_spans.sort(key=lambda span: span[1])
        return {
            "spans": spans,
            "masked_text": list(map(_mask_spans, texts, spans)),
            "converged": converged,
        }

    schema = f"spans ARRAY<{SPAN_SCHEMA}>, masked_text STRING, converged BOOLEAN"
    return unpack_passthrough(
        with_batch_columns(
            docs.select(pack_passthrough(keep), valid_text()), detect_and_mask, schema
        )
    )


def find_pattern_spans(text: str) -> Iterator[tuple]:
    """Yield each pattern's leftmost matches that pass validation. Substrings of an invalid match are not retried."""
    for kind, pattern in PATTERNS.items():
        if _REQUIRED_CHAR.get(kind, "") in text:
            valid_matches = (
                match
                for match in pattern.finditer(text)
                if _is_valid_match(kind, match[0])
            )
            yield from ((kind, *match.span(), 1.0, True) for match in valid_matches)


def _is_valid_match(kind: str, match: str) -> bool:
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in match.split(".")
        )
    digits = [int(character) for character in match if character.isdigit()]
    if kind == "card":
        checksum = sum(digits[-1::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 14 <= len(digits) <= 19 and checksum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def _span_coverage(spans: list[tuple], length: int) -> np.ndarray:
    is_covered = np.zeros(length, bool)
    for _, start, end, *_ in spans:
        is_covered[start:end] = True
    return is_covered


def _mask_spans(text: str, spans: list[tuple]) -> str:
    """Replace each span with a placeholder. Overlapping spans are merged and use the first span's placeholder."""
    pieces, cursor = [], 0
    for kind, start, end, *_ in spans:
        if start >= cursor:
            pieces += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*pieces, text[cursor:]])


def _build_vocabularies(tokens: Words) -> tuple[pa.Array, pa.Array]:
    """Return the lowercased words that meet the minimum document frequency, and the subset that is mostly lowercase."""
    lowercased = pc.utf8_lower(tokens.spellings)
    encoded = lowercased.dictionary_encode()
    word_ids = encoded.indices.to_numpy()[tokens.ids]
    vocab_size = len(encoded.dictionary)
    doc_frequencies = np.bincount(
        np.unique(offsets_to_segment_ids(tokens.bounds) << 32 | word_ids) & 0xFFFFFFFF,
        minlength=vocab_size,
    )
    is_lower = pc.equal(lowercased, tokens.spellings).to_numpy(zero_copy_only=False)[
        tokens.ids
    ]
    is_known = doc_frequencies >= _MIN_EXAMPLES_PER_WORD
    is_common = is_known & (np.bincount(word_ids, is_lower - 0.5, vocab_size) > 0)
    return encoded.dictionary.filter(is_known), encoded.dictionary.filter(is_common)
