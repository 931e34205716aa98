"""Brute-force, single-machine reference implementations of the corpus operators, and a synthetic text generator."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import DataFrame, Row

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a reproducible text of ``n_words`` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def collect_sorted(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def tokenize(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def word_ngrams(words: list[str], size: int) -> list[tuple]:
    return (
        [
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
        ]
        if words
        else []
    )


def near_duplicates(
    texts: list[str | None], threshold_pct: int
) -> list[tuple[int, int]]:
    """Group texts by Jaccard similarity and return each text's distinct shingle count and its group's lowest index."""
    sets = [
        set(word_ngrams(tokenize(text, NON_WHITESPACE_PATTERN), 5)) for text in texts
    ]
    postings = defaultdict(list)
    for doc_id, shingles in enumerate(sets):
        for shingle in shingles:
            postings[shingle].append(doc_id)
    groups = list(range(len(texts)))
    for (i, j), overlap in Counter(
        pair for ids in postings.values() for pair in combinations(ids, 2)
    ).items():
        if (
            100 * overlap >= threshold_pct * (len(sets[i]) + len(sets[j]) - overlap)
            and groups[i] != groups[j]
        ):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return list(zip(map(len, sets), groups))


def without_repeats(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple], bytes]]:
    """Remove all repeated substrings of ``length`` bytes and return each text's removed spans and remaining bytes."""
    contents = [(text or "").encode() for text in texts]
    results = []
    counts = Counter(
        data[start : start + length]
        for data in contents
        for start in range(len(data) - length + 1)
    )
    for data in contents:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\1" * length
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"\1+", removal_mask)], remaining)
        )
    return results


def contamination(
    texts: list[str | None], items: list[tuple], size: int = 10
) -> list[tuple[int, int, list[str]]]:
    """Return each text's word count, contaminated word count and matching benchmark item IDs."""
    item_ids_by_ngram, results = defaultdict(set), []
    for item_id, text in items:
        for ngram in word_ngrams(tokenize(text, ALPHANUMERIC_PATTERN), size):
            item_ids_by_ngram[ngram].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for text in texts:
        words = tokenize(text, ALPHANUMERIC_PATTERN)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (len(words), len(hit_positions), sorted(map(str, matched_ids - {None})))
        )
    return results


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return the (kind, start, end) spans of email addresses, IP addresses, card numbers and phone numbers."""

    def digits(match: str) -> str:
        return re.sub(r"\D", "", match)

    def passes_luhn(number: str) -> bool:
        weighted = "".join(
            str(int(digit) * (1 + index % 2))
            for index, digit in enumerate(reversed(number))
        )
        return sum(map(int, weighted)) % 10 == 0

    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda match: 14 <= len(digits(match)) <= 19 and passes_luhn(digits(match)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(digits(match)) <= 15,
        ),
    ]
    spans = [
        (kind, *m.span())
        for kind, regex, check in rules
        for m in re.finditer(regex, text or "")
        if check(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def quality_counts(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """Count words, word characters, symbols, duplicate lines and repeated words, and flag failure of the base rules."""
    text = text or ""
    words = re.findall(NON_WHITESPACE_PATTERN, text)
    lines = [
        line for line in text.split("\n") if re.search(NON_WHITESPACE_PATTERN, line)
    ]
    ngrams = word_ngrams(words, 5)
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(words) < 10 or 5 * len(
        repeated
    ) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def find_phrase_positions(
    text: str | None, phrases: dict[str, str]
) -> list[tuple[int, str]]:
    words = tokenize(text, ALPHANUMERIC_PATTERN)
    patterns = [(phrase.split(), label) for phrase, label in phrases.items()]
    return [
        (i, label)
        for i in range(len(words))
        for ngram, label in patterns
        if words[i : i + len(ngram)] == ngram
    ]


class KneserNey:
    """Interpolated modified Kneser-Ney trigram language model over whitespace-separated tokens."""

    def __init__(self, texts: list[str]):
        word_counts = Counter(word for text in texts for word in text.split())
        self.vocabulary = {word for word, count in word_counts.items() if count > 1} | {
            "<edge>",
            "<rare>",
        }
        self._rare_types = len(word_counts.keys() - self.vocabulary)
        trigrams = Counter(ngram for text in texts for ngram in self._trigrams(text))
        bigrams = Counter(ngram[1:] for ngram in trigrams)
        self._followers = defaultdict(dict)
        self._discounts = {}
        for order, counts in {
            3: trigrams,
            2: bigrams,
            1: Counter(ngram[1:] for ngram in bigrams),
        }.items():
            for ngram, count in counts.items():
                self._followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            self._discounts[order] = [0, 0.5, 1.0, 1.5]
            if all(n[count] for count in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimated = [
                    1 - 2 * y * n[2] / n[1],
                    2 - 3 * y * n[3] / n[2],
                    3 - 4 * y * n[4] / n[3],
                ]
                self._discounts[order] = (
                    [0, *estimated] if min(estimated) > 0 else self._discounts[order]
                )

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / len(self.vocabulary)
        )
        next_counts = self._followers.get(ngram[:-1])
        discounts = self._discounts[len(ngram)]
        if not next_counts:
            return lower_order_prob
        count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in next_counts.values())
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_counts.values())

    def log_perplexity(self, text: str) -> float:
        ngrams = self._trigrams(text)
        probs = [
            self.probability(ngram) / (1 + self._rare_types * (ngram[-1] == "<rare>"))
            for ngram in ngrams
        ]
        return -sum(map(math.log, probs)) / len(ngrams)

    def _trigrams(self, text: str) -> list[tuple]:
        words = [word if word in self.vocabulary else "<rare>" for word in text.split()]
        return word_ngrams(["<edge>", "<edge>", *words, "<edge>"], 3)
