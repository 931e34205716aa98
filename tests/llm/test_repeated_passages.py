"""Prefix-free parsing sorts suffixes, and deduplication removes exactly the repeated bytes."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest

from datalathe.llm import repeated_passages
from datalathe.llm.prefix_free import sorted_suffixes
from datalathe.llm.repeated_passages import remove_repeated_passages
from datalathe.llm.texts import Texts
from tests.llm import plain


def make_overlapping_texts(seed: int, count: int) -> list[str]:
    """Generate texts that mix random words with substrings of around 200 characters from a few shared sources."""
    rng = random.Random(seed)
    sources = [
        plain.random_text(-1, 200),
        "é字" * 300,
        "ab" * 400,
        plain.random_text(-2, 500, 3),
    ]

    def sample_segment() -> str:
        source = rng.choice(sources)
        start = rng.randrange(300)
        filler = plain.random_text(rng.randrange(10**9), rng.randrange(60))
        return rng.choice(
            [filler, source[start : start + rng.choice([30, 199, 200, 201, 320])]]
        )

    return [
        "".join(sample_segment() for _ in range(rng.randrange(5))) for _ in range(count)
    ]


def assert_matches_reference(documents, texts: list[str], min_length: int) -> None:
    rows = plain.collect_sorted(remove_repeated_passages(documents(texts), min_length))
    assert [
        (list(map(tuple, row.spans)), row.kept_bytes) for row in rows
    ] == plain.without_repeats(texts, min_length)


@pytest.mark.parametrize("depth", [1, 9, 200])
def test_prefix_free_parsing_sorts_suffixes(depth):
    texts = Texts.of(pa.array(make_overlapping_texts(depth, 60)))
    suffix_array = sorted_suffixes(texts, depth)
    prefixes = [texts.data[start : start + depth].tobytes() for start in suffix_array]
    assert prefixes == sorted(prefixes)
    assert sorted(suffix_array) == [
        start
        for low, high in pairwise(texts.bounds)
        for start in range(low, high - depth + 1)
    ]


@pytest.mark.parametrize("length", [12, 200])
def test_removal_matches_brute_force_window_counts(documents, length):
    passage = plain.random_text(1, 60)[:200]
    split_passage = plain.random_text(2, 60)[:300]
    edge_cases = [
        passage,
        f"<{passage}>",
        passage[:199],
        split_passage[:150],
        split_passage[150:],
        split_passage,
    ]
    edge_cases += ["z" * 200, "y" * 201, "q" * 3000]
    assert_matches_reference(
        documents, make_overlapping_texts(0, 120) + edge_cases, length
    )


def test_skewed_passage_is_repartitioned_by_window(documents, as_if_large, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWDED_FRAGMENTS", 5)
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 50_000)
    texts = [
        plain.random_text(seed, 20)
        + plain.random_text(1000, 50)
        + plain.random_text(seed + 500, 20)
        for seed in range(40)
    ]
    assert_matches_reference(documents, texts + make_overlapping_texts(1, 20), 200)
