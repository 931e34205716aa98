"""Test that the FM-index finds every occurrence and decontamination flags exactly the words in benchmark n-grams."""

import random

import numpy as np
import pytest

from datalathe.llm import decontamination
from datalathe.llm.arrays import lengths_to_offsets
from datalathe.llm.decontamination import decontaminate
from datalathe.llm.fm_index import FmIndex
from datalathe.runtime import scratch_table
from tests.llm import plain

ITEM_SCHEMA = "item_id LONG, text STRING"


@pytest.mark.parametrize("alphabet", [1, 2, 3, 9])
def test_fm_index_finds_all_occurrences(alphabet):
    rng = np.random.default_rng(alphabet)
    offsets = lengths_to_offsets([0, 70, 1, 0, 200, 64, 3])
    symbols = rng.integers(0, alphabet, offsets[-1])
    patterns = rng.integers(-1, alphabet + 1, (300, 4))
    lengths = rng.integers(1, 5, len(patterns))
    expected = [
        (pattern_id, start)
        for pattern_id, length in enumerate(lengths)
        for low, high in zip(offsets, offsets[1:])
        for start in range(low, high - length + 1)
        if symbols[start : start + length].tolist()
        == patterns[pattern_id, :length].tolist()
    ]
    assert sorted(zip(*FmIndex(symbols, offsets).find(patterns, lengths))) == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_hits_match_brute_force_search_for_any_block_size(
    documents, table, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 2000)
    rng, items = random.Random(0), [
        (item_id, plain.random_text(item_id, 25)) for item_id in range(12)
    ]
    items += [
        (100, items[2][1]),
        items[3],
        (20, "Ça, VA"),
        (21, "?!"),
        (22, None),
        (None, "no id"),
    ]

    def sample_excerpt() -> str:
        return "-".join(
            rng.choice(items[:12])[1]
            .upper()
            .split()[rng.randrange(15) :][: rng.choice([9, 10, 14])]
        )

    texts = [
        f"{sample_excerpt()} {plain.random_text(seed + 50, seed % 3)} {sample_excerpt()}"
        for seed in range(60)
    ]
    texts += ["Ça va", "ça va", "Ça", "va", "it has no id", None]
    rows = plain.collect_sorted(
        decontaminate(documents(texts), table(items, ITEM_SCHEMA))
    )
    assert [
        (row.n_words, row.n_hit, row.item_ids) for row in rows
    ] == plain.contamination(texts, items)
    assert all(
        len(plain.tokenize(row.clean_text, plain.ALPHANUMERIC_PATTERN))
        == row.n_words - row.n_hit
        for row in rows
    )


def test_multi_block_benchmark_materializes_hits_without_text(
    documents, table, as_if_large, monkeypatch
):
    scratch_dfs = []

    def scratch_table_spy(df):
        scratch_dfs.append(scratch_table(df))
        return scratch_dfs[-1]

    monkeypatch.setattr(decontamination, "scratch_table", scratch_table_spy)
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", 300)
    items = [(item_id, plain.random_text(item_id, 12)) for item_id in range(12)]
    texts = (
        [" ".join(text for _, text in items)] * 10
        + [plain.random_text(seed, 30) for seed in range(50, 70)]
        + [None]
    )
    rows = plain.collect_sorted(
        decontaminate(documents(texts), table(items, ITEM_SCHEMA))
    )
    assert [
        (row.n_words, row.n_hit, row.item_ids) for row in rows
    ] == plain.contamination(texts, items)
    assert [row.clean_text.strip() for row in rows] == [""] * 10 + texts[10:-1] + [""]
    assert len(scratch_dfs) > 1 and all(
        "text" not in df.columns and df.count() <= 1 for df in scratch_dfs
    )


def test_overlapping_matches_are_removed_as_one_span(documents, table):
    items_df = table([(1, "b c d e"), (2, "d e f")], ITEM_SCHEMA)
    contaminated, clean = plain.collect_sorted(
        decontaminate(documents(["Ä (b, c d. E f) g", "b c"]), items_df, window_words=3)
    )
    assert (contaminated.spans, contaminated.clean_text, contaminated.contaminated) == (
        [(1, 6)],
        "Ä () g",
        True,
    )
    assert (clean.spans, clean.clean_text, clean.contaminated) == ([], "b c", False)


def test_empty_benchmark_flags_no_contamination(documents, table):
    assert (
        not decontaminate(documents(["some words"]), table([], ITEM_SCHEMA))
        .first()
        .contaminated
    )
