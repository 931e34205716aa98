"""Quality rules based on simple counts and a document's distance from the reference distribution of its language.

Each reference consists of a character class histogram and a histogram of the most common words, both aggregated over
the corpus. Low-quality text such as all caps, symbol runs or keyword lists has a high Jensen-Shannon distance to them.
"""

import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, greatest, lit, sqrt

from datalathe.llm.arrays import (
    merge_spans,
    factorize_rows,
    offsets_to_segment_ids,
    segment_sums,
)
from datalathe.llm.frames import (
    Columns,
    with_batch_columns,
    map_batches,
    optional_text,
    pack_passthrough,
    unpack_passthrough,
    valid_text,
)
from datalathe.llm.texts import NON_WHITESPACE, Texts, Words, lookup_indices
from datalathe.operators.ordering import top_per_group
from datalathe.runtime import broadcast_model, collect_bounded

CHARACTER_CLASSES = [
    "blank",
    "letter",
    "capital",
    "digit",
    "punctuation",
    "symbol",
    "other",
]
SYMBOLS = "#*$%&|<>"
COMMON_WORDS = 16
MAX_LANGUAGES = 2000
COUNTED_BYTES = 1 << 22
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

_BLANK, _LETTER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL, _OTHER = range(
    len(CHARACTER_CLASSES)
)
_TRIMMED = ".,;:!?\"'()¿¡«»“”„"
_LONGEST_COMMON_WORD = 64


@dataclass(frozen=True)
class DistanceThreshold:
    """Maximum distance for a histogram of ``n`` items: unlimited if ``n < min_items``, otherwise
    ``sqrt(distance ** 2 + noise / n)``, which allows for sampling noise in short texts.
    """

    distance: float
    noise: float
    min_items: int

    def allows(self, distance_col: str, items: Column) -> Column:
        """Check whether ``distance_col`` is null or within the threshold."""
        is_within = col(distance_col) <= sqrt(
            self.distance**2 + self.noise / greatest(items, lit(1))
        )
        return (items < self.min_items) | coalesce(is_within, lit(True))


@dataclass(frozen=True)
class ReferenceDistribution:
    """A language's relative frequencies of character classes and common ``words``, with a final bin for other words."""

    class_shares: np.ndarray
    words: pa.Array
    word_shares: np.ndarray


def fit_references(docs: DataFrame) -> dict[str, ReferenceDistribution]:
    """Fit a reference distribution for each ``lang`` from all of its documents that pass the base rules.

    Class frequencies are averaged in square-root space. This approximates the histogram with the lowest mean divergence
    from the documents and is robust to a minority of outliers. Ties in word frequency are broken alphabetically.
    """
    rows = docs.select(valid_text(), optional_text(docs, "lang")).where(
        "lang IS NOT NULL"
    )
    partials = map_batches(
        rows,
        _partial_reference_sums,
        "lang STRING, part STRING, item STRING, amount DOUBLE",
        COUNTED_BYTES,
    )
    sums = partials.groupBy("lang", "part", "item").agg(F.sum("amount").alias("amount"))
    top_items = top_per_group(
        sums, ["lang", "part"], [desc("amount"), "item"], COMMON_WORDS
    )
    max_entries = MAX_LANGUAGES * (COMMON_WORDS + len(CHARACTER_CLASSES) + 1)
    collected = collect_bounded(
        top_items, max_entries, "entries of language references"
    )

    references = {}
    for language, entries in groupby(sorted(collected), lambda entry: entry.lang):
        amounts = {
            part: {e.item: e.amount for e in group}
            for part, group in groupby(entries, lambda e: e.part)
        }
        squares = np.square([amounts["class"][name] for name in CHARACTER_CLASSES])
        words = amounts.get("word", {})
        shares = np.array(list(words.values())) / amounts["total"]["words"]
        shares = np.append(shares, max(1 - shares.sum(), 0))
        references[language] = ReferenceDistribution(
            squares / squares.sum(), pa.array(list(words), pa.string()), shares
        )
    return references


def apply_quality_rules(
    docs: DataFrame,
    references: Mapping[str, ReferenceDistribution],
    character_limit: DistanceThreshold = DistanceThreshold(0.16, 6.0, 100),
    word_limit: DistanceThreshold = DistanceThreshold(0.28, 7.0, 40),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute each document's counts, its two distances from the reference for its ``lang``, and a ``kept`` flag.

    Words are split on ASCII whitespace. The counts are ``n_chars``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in a repeated
    5-gram). ``base_failed`` flags texts with fewer than ten words, including null and empty texts, or over 20% repeated
    words. The rest are kept if ``character_distance`` and ``word_distance``, both from 0 to 1, are within their limits.

    A document whose language is null or has no reference gets its minimum distances across all references. If there
    are no references or the document has no words, the distances are null and only the base rules apply.
    """
    broadcast_references = broadcast_model(docs.sparkSession, references)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        profile = _TextProfile(Texts.of(batch["text"]))
        distances = profile.distances(batch["lang"], broadcast_references.value)
        texts = batch["text"].cast(pa.binary()).to_pylist()
        lines_per_doc = (
            [line for line in text.split(b"\n") if line.strip()] for text in texts
        )
        return {
            "n_chars": profile.classes.sum(axis=1),
            "n_words": profile.n_words,
            "word_chars": profile.classes.sum(axis=1) - profile.classes[:, _BLANK],
            "n_symbols": profile.classes[:, _SYMBOL],
            "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_doc],
            "n_repeat_words": profile.n_repeat_words,
            "base_failed": profile.base_failed,
            "character_distance": pa.array(distances[0], from_pandas=True),
            "word_distance": pa.array(distances[1], from_pandas=True),
        }

    schema = """
        n_chars LONG, n_words LONG, word_chars LONG, n_symbols LONG, n_dup_lines LONG, n_repeat_words LONG,
        base_failed BOOLEAN, character_distance DOUBLE, word_distance DOUBLE"""
    scored = with_batch_columns(
        docs.select(pack_passthrough(keep), valid_text(), optional_text(docs, "lang")),
        score_batch,
        schema,
    )
    within_limits = character_limit.allows("character_distance", col("n_chars"))
    within_limits &= word_limit.allows("word_distance", col("n_words"))
    return unpack_passthrough(
        scored.withColumn("kept", ~col("base_failed") & within_limits)
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance (0 to 1) between each non-empty row of ``counts`` and ``reference``."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    observed = counts / counts.sum(axis=1, keepdims=True)
    return np.sqrt(
        np.clip(
            entropy((observed + reference) / 2)
            - (entropy(observed) + entropy(reference)) / 2,
            0,
            1,
        )
    )


class _TextProfile:
    """Word, character class and repetition statistics for a batch of texts."""

    def __init__(self, texts: Texts):
        classes, offsets = texts.characters(_character_class)
        self.classes = _histograms(
            offsets_to_segment_ids(offsets), classes, len(texts), len(CHARACTER_CLASSES)
        )
        self.words = Words.of(texts, NON_WHITESPACE)
        self.n_words = np.diff(self.words.bounds)
        self.n_repeat_words = self._repeated_words()
        self.base_failed = (self.n_words < MIN_WORDS) | (
            100 * self.n_repeat_words > MAX_REPEAT_PERCENT * self.n_words
        )

    def distances(
        self, languages: pa.Array, references: Mapping[str, ReferenceDistribution]
    ) -> np.ndarray:
        """Return the character and word distances of each text, or NaN where they are undefined."""
        distances = np.full((2, len(languages)), np.nan)
        lang_ids = lookup_indices(languages, pa.array(list(references), pa.string()))
        normalized = _normalize_words(self.words.spellings)
        row_ids = offsets_to_segment_ids(self.words.bounds)
        for lang_id, reference in enumerate(references.values()):
            is_compared = np.isin(lang_ids, [lang_id, -1]) & (self.n_words > 0)
            if is_compared.any():
                idx = np.flatnonzero(is_compared[row_ids])
                bins = lookup_indices(
                    normalized, reference.words, missing=len(reference.words)
                )
                counts = _histograms(
                    row_ids[idx],
                    bins[self.words.ids[idx]],
                    len(lang_ids),
                    len(reference.word_shares),
                )
                lang_distances = [
                    jensen_shannon_distance(
                        self.classes[is_compared], reference.class_shares
                    ),
                    jensen_shannon_distance(counts[is_compared], reference.word_shares),
                ]
                distances[:, is_compared] = np.fmin(
                    distances[:, is_compared], lang_distances
                )
        return distances

    def _repeated_words(self) -> np.ndarray:
        ngrams, offsets = self.words.windows(REPEAT_WINDOW)
        row_ids = offsets_to_segment_ids(offsets)
        ngram_ids = factorize_rows(np.column_stack([ngrams, row_ids.astype(np.int32)]))
        repeated = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
        ngram_starts = repeated + (self.words.bounds - offsets)[row_ids[repeated]]
        starts, ends = merge_spans(ngram_starts, ngram_starts + REPEAT_WINDOW)
        return segment_sums(ends - starts, np.searchsorted(starts, self.words.bounds))


def _partial_reference_sums(batch: pa.RecordBatch) -> Columns:
    """Compute one batch's per-language sums: word counts, total words, and square roots of class frequencies."""
    profile = _TextProfile(Texts.of(batch["text"]))
    languages = batch["lang"].take(
        pa.array(np.arange(len(batch)), mask=profile.base_failed)
    )
    counts = profile.words.count_by(languages)
    counts = counts.filter(
        pc.less_equal(pc.utf8_length(counts["word"]), _LONGEST_COMMON_WORD)
    )
    words = {
        "lang": counts["label"],
        "part": pa.repeat("word", len(counts)),
        "item": _normalize_words(counts["word"]),
        "amount": counts["n"].cast(pa.float64()),
    }
    words = pa.table(words).filter(pc.utf8_is_alpha(words["item"]))
    sums = []
    for language in languages.drop_null().unique().to_pylist():
        lang_mask = (
            pc.equal(languages, language)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        roots = np.sqrt(
            profile.classes[lang_mask]
            / profile.classes[lang_mask].sum(axis=1, keepdims=True)
        ).sum(axis=0)
        sums += [
            (language, "class", name, root)
            for name, root in zip(CHARACTER_CLASSES, roots)
        ]
        sums += [(language, "total", "words", float(profile.n_words[lang_mask].sum()))]
    table = pa.concat_tables(
        [words, pa.Table.from_struct_array(pa.array(sums, pa.struct(words.schema)))]
    )
    return dict(zip(table.column_names, table.columns))


def _histograms(
    row_ids: np.ndarray, bins: np.ndarray, rows: int, width: int
) -> np.ndarray:
    return np.bincount(row_ids * width + bins, minlength=rows * width).reshape(
        rows, width
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words), _TRIMMED)


def _character_class(character: str) -> int:
    if character in " \t\n\v\f\r":
        return _BLANK
    if character in SYMBOLS:
        return _SYMBOL
    if character.isupper():
        return _CAPITAL
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT, "P": _PUNCTUATION}.get(
        unicodedata.category(character)[0], _OTHER
    )
