"""Quality counts are exact, and Jensen-Shannon distances separate prose from synthetic low-quality text."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from datalathe.llm import quality_rules
from datalathe.llm.quality_rules import (
    apply_quality_rules,
    fit_references,
    jensen_shannon_distance,
)
from tests.llm import plain

SCHEMA = "doc_id LONG, text STRING, lang STRING"


def random_text_with_stopwords(
    seed: int, length: int, common: str = "the of and"
) -> str:
    rng = random.Random(seed)
    rare_words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(length)]
    return " ".join(
        rng.choice(common.split()) if rng.random() < 0.4 else word
        for word in rare_words
    )


def test_js_distance_matches_known_values():
    distances = jensen_shannon_distance(
        np.array([[2, 2, 0], [0, 0, 5], [1, 0, 1]]), np.array([0.5, 0.5, 0])
    )
    assert distances == pytest.approx([0, 1, 0.5**0.5])


def test_counts_match_reference(documents):
    rng = random.Random(0)
    parts = [
        "a ",
        "a ",
        "a ",
        "A ",
        "b\n",
        "\n",
        "\r\n",
        " ",
        "#é|",
        "\xa0",
        "😀\t",
        "a b c d e ",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)] + [
        None,
        random_text_with_stopwords(0, 10),
        random_text_with_stopwords(0, 9),
    ]
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    rows = plain.collect_sorted(apply_quality_rules(documents(texts), {}))
    assert [tuple(row[name] for name in columns) for row in rows] == list(
        map(plain.quality_counts, texts)
    )
    assert all(
        row.kept != row.base_failed and row.word_distance is None for row in rows
    )


def test_rejects_text_far_from_language_distribution_unless_too_short(
    table, monkeypatch
):
    monkeypatch.setattr(quality_rules, "COUNTED_BYTES", 4000)
    corpus = [(n, random_text_with_stopwords(n, 200), "en") for n in range(30)]
    corpus += [
        (n, random_text_with_stopwords(n, 200, "der die und"), "de") for n in range(30)
    ]
    references = fit_references(table([*corpus, (0, "spam " * 9000, "en")], SCHEMA))
    word_freqs = dict(
        zip(references["en"].words.to_pylist(), references["en"].word_shares)
    )
    assert (
        word_freqs["the"]
        == sum(text.split().count("the") for _, text, _ in corpus) / 6000
        and "spam" not in word_freqs
    )

    cases = {
        (random_text_with_stopwords(99, 200), "en"): True,
        (random_text_with_stopwords(99, 200).upper(), "en"): False,
        (random_text_with_stopwords(99, 200).replace(" ", "## "), "en"): False,
        (random_text_with_stopwords(99, 200, "der die und"), "en"): False,
        (random_text_with_stopwords(99, 200, "der die und"), None): True,
        (random_text_with_stopwords(99, 200, "x y z"), "unlisted"): False,
        (random_text_with_stopwords(99, 12, "x y z").upper(), "en"): True,
    }
    result_df = apply_quality_rules(
        table([(doc_id, *case) for doc_id, case in enumerate(cases)], SCHEMA),
        references,
    )
    assert [row.kept for row in plain.collect_sorted(result_df)] == list(cases.values())


def reference_js_distance(items: list, reference: dict) -> float:
    observed = {item: count / len(items) for item, count in Counter(items).items()}
    probabilities = [
        (p, item)
        for distribution in (observed, reference)
        for item, p in distribution.items()
        if p
    ]
    return math.sqrt(
        sum(
            p * math.log2(2 * p / (observed.get(item, 0) + reference.get(item, 0)))
            for p, item in probabilities
        )
        / 2
    )


def test_distances_and_kept_flags_match_reference_with_alphabetical_tie_break(
    table, monkeypatch
):
    monkeypatch.setattr(quality_rules, "COMMON_WORDS", 7)
    texts = [
        random_text_with_stopwords(seed, 12 + 9 * seed)
        + " tie ties tied tier tiers tiered"
        for seed in range(20)
    ]
    texts += [
        random_text_with_stopwords(50, 150).upper(),
        random_text_with_stopwords(51, 200, common="x1 x2 x3 x4"),
        random_text_with_stopwords(52, 90).replace(" ", "# "),
        "no.",
    ]
    docs = table([(doc_id, text, "en") for doc_id, text in enumerate(texts)], SCHEMA)
    rows = plain.collect_sorted(apply_quality_rules(docs, fit_references(docs)))

    def classify_chars(text: str) -> list[str]:
        return [
            (
                "a"
                if char.islower()
                else "A" if char.isupper() else "0" if char.isdigit() else char
            )
            for char in text
        ]

    valid_texts = [text for text in texts if not plain.quality_counts(text)[-1]]
    sqrt_freq_sums = {
        char_class: sum(
            math.sqrt(classify_chars(text).count(char_class) / len(text))
            for text in valid_texts
        )
        for char_class in "aA0 #."
    }
    class_freqs = {
        char_class: total**2 / sum(other**2 for other in sqrt_freq_sums.values())
        for char_class, total in sqrt_freq_sums.items()
    }
    word_counts = Counter(" ".join(valid_texts).lower().split())
    word_freqs = {
        word: word_counts[word] / word_counts.total()
        for word in "the of and tie tied tier tiered".split()
    }
    word_freqs[None] = 1 - sum(word_freqs.values())
    for row, text in zip(rows, texts, strict=True):
        words = [word if word in word_freqs else None for word in text.lower().split()]
        char_distance = reference_js_distance(classify_chars(text), class_freqs)
        word_distance = reference_js_distance(words, word_freqs)
        assert (row.character_distance, row.word_distance) == pytest.approx(
            (char_distance, word_distance)
        )
        within_threshold = len(text) < 100 or char_distance**2 <= 0.16**2 + 6 / len(
            text
        )
        within_threshold &= len(
            words
        ) < 40 or word_distance**2 <= 0.28**2 + 7 / len(words)
        assert row.kept == (text in valid_texts and within_threshold)
    assert [row.kept for row in rows] == [True] * 20 + [False] * 4
