"""Tests that sketches estimate Jaccard similarity and near-duplicate groups match a brute-force comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from datalathe.llm import hyperminhash, near_duplicates
from datalathe.llm.hyperminhash import BORROWED_FLAG, Sketcher
from datalathe.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from datalathe.operators.graph import components
from datalathe.runtime import session_settings, default_partition_count
from tests.llm import plain


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice([[], [f"new{seed}"]])
    return " ".join(words)


@pytest.mark.parametrize("size", [20, 300, 50_000])
def test_estimates_and_register_match_rate_approximate_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    sketcher = Sketcher()
    estimates = []
    match_rates = []
    for _ in range(40):
        hashes = rng.integers(0, 1 << 64, size * 5 // 4, np.uint64)
        left, right = (
            sketcher.registers(np.sort(subset))
            for subset in (hashes[:size], hashes[-size:])
        )
        estimates += list(
            hyperminhash.estimate_jaccard(left, size, right[None], np.array([size]))
        )
        match_rates.append(np.mean(left == right))
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.015) and np.mean(
        match_rates
    ) == pytest.approx(0.6, abs=0.02)


def test_expected_collisions_match_observed_mean():
    rng = np.random.default_rng(0)
    sketcher = Sketcher()
    small, large = (
        np.array(
            [
                sketcher.registers(np.sort(rng.integers(0, 1 << 64, size, np.uint64)))
                for _ in range(250)
            ]
        )
        for size in (400, 1500)
    )
    observed = np.mean(
        [((large == sketch) & (sketch < BORROWED_FLAG)).sum(axis=1) for sketch in small]
    )
    assert observed == pytest.approx(
        hyperminhash.expected_collisions(400, np.array([1500]))[0], rel=0.1
    )


def test_band_width_rejects_threshold_with_unachievable_miss_rate():
    with pytest.raises(ValueError, match="miss rate"):
        hyperminhash.band_width(0.01, 1e-9)


@pytest.mark.parametrize("crowded", [2, 1000])
def test_groups_spanning_many_blocks_match_brute_force(
    documents, as_if_large, monkeypatch, crowded
):
    monkeypatch.setattr(near_duplicates, "CROWDED_BLOCKS", crowded)
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 30_000)
    base = plain.random_text(0, 120)
    chain = [plain.random_text(1, 150)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], step, 2))
    texts = (
        [apply_random_edits(base, seed, 1 + seed % 4) for seed in range(90)]
        + chain[::-1]
        + [plain.random_text(2, 50)] * 30
    )
    words = plain.random_text(3, 24).split()
    texts += [" ".join(words), " ".join(words[:21]), " ".join(words[4:])]
    texts += ["Two words", "two\tWORDS", "two", "É", "é", " ", " "]
    rows = plain.collect_sorted(near_duplicate_groups(documents(texts), 0.85))
    expected = plain.near_duplicates(texts, 85)
    assert [(row.n_shingles, row.component_id) for row in rows] == expected
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)
    groups = [group for _, group in expected]
    assert groups[-9] == groups[-10] != groups[-8] and 1 < len(set(groups[:90])) < 80


def test_dense_group_avoids_pairwise_block_comparisons(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 50_000)
    candidate_counts = []
    original_links = near_duplicates._links

    def spy_links(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_links(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_links", spy_links)
    groups = near_duplicate_groups(
        documents([f"{plain.random_text(0, 100)} visitor{i}" for i in range(400)])
    )
    assert {row.component_id for row in groups.collect()} == {0}
    assert sum(candidate_counts) < 450


def test_candidates_scale_linearly_for_templated_pages_just_below_threshold(
    documents, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(near_duplicates, "CROWDED_BLOCKS", 2)
    candidate_counts = []
    original_screened = near_duplicates._screened

    def spy_screened(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_screened(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_screened", spy_screened)
    for count in (100, 200):
        # Pairwise similarity is 0.83. Every tenth page has a near-duplicate that matches only that page.
        pages = [
            plain.random_text(0, 104)
            + "".join(f" p{page}w{word}" for word in range(10))
            for page in range(count)
        ]
        texts = pages + [page + " more" for page in pages[::10]]
        rows = plain.collect_sorted(near_duplicate_groups(documents(texts), 0.85))
        assert [
            (row.n_shingles, row.component_id) for row in rows
        ] == plain.near_duplicates(texts, 85)
        # Candidates are near-duplicates plus a few register collisions. Without splitting, each page is in ~12 tiles.
        assert (
            sum(row.kept for row in rows) == count
            and 0 < candidate_counts[-1] <= count // 3
        )


@pytest.mark.parametrize("broadcast_shingles", [0, 5, 1000])
def test_prefix_filter_keeps_all_pairs_at_or_above_threshold(
    table, monkeypatch, broadcast_shingles
):
    monkeypatch.setattr(near_duplicates, "BROADCAST_SHINGLES", broadcast_shingles)
    rng = random.Random(0)
    words = [f"w{i}" for i in range(30)]
    sets = [
        set(rng.sample(words[:14], rng.randint(7, 12)) + rng.sample(words, 1))
        for _ in range(80)
    ]
    rows = [
        (key, key, key, len(shingles), " ".join(shingles))
        for key, shingles in enumerate(sets)
    ]
    texts = table(
        rows, "key LONG, block LONG, label LONG, n_shingles LONG, text STRING"
    )
    buckets = near_duplicates._prefix_filter_buckets(
        texts, near_duplicates._Matcher(0.75, 1, 1)
    )
    candidates = near_duplicates._cross_block_candidates(
        near_duplicates._split_buckets_by_block(buckets)
    )
    candidate_pairs = {
        tuple(sorted(keys))
        for _, keys in candidates.groupBy("tile").agg({"key": "collect_list"}).collect()
    }
    similarity = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(range(80), 2)
    }
    assert (
        0.75 in similarity.values()
        and {pair for pair, score in similarity.items() if score >= 0.75}
        <= candidate_pairs
    )
    assert len(candidate_pairs) < 0.7 * len(similarity)


def test_template_shingles_are_emitted_only_within_prefix():
    matcher = near_duplicates._Matcher(0.8, 1, 1)
    template = " ".join(f"w{i}" for i in range(95))
    texts = [
        template + "".join(f" p{page}w{word}" for word in range(5)) for page in range(3)
    ]
    pages = pa.record_batch(
        dict.fromkeys(["key", "block", "label"], [0, 1, 2]) | {"n_shingles": [100] * 3}
    )
    pages = pages.append_column("text", pa.array(texts))
    counts = matcher.shingle_counts(pages)
    emitted = matcher.rarer_shingles(
        pages, pa.array(counts["bucket"][counts["count"] == 3])
    )
    assert emitted["key"].to_pylist() == sorted([0, 1, 2] * 21) and set(
        emitted["skipped"]
    ) == {79}


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(table):
    text_a, text_b, text_c = (plain.random_text(seed, 80) for seed in range(3))
    rows = [
        (7, text_a),
        (7, text_a),
        (3, text_a + " more"),
        (None, text_a),
        (5, text_b),
        (5, text_b),
        (5, text_c),
        *[(None, "x")] * 2,
    ]
    deduplicated = drop_near_duplicates(
        table([*rows, (8, None), (9, None)], "doc_id LONG, text STRING")
    ).collect()
    expected = [
        (3, text_a + " more"),
        (5, text_b),
        (5, text_c),
        (None, "x"),
        (8, None),
        (9, None),
    ]
    assert sorted(map(tuple, deduplicated), key=str) == sorted(expected, key=str)


def test_initial_contraction_of_small_graph_uses_multiple_partitions(
    spark, table, monkeypatch
):
    checkpoints = []
    original_checkpoint = components.checkpoint

    def spy_checkpoint(df):
        checkpoints.append(original_checkpoint(df))
        return checkpoints[-1]

    monkeypatch.setattr(components, "checkpoint", spy_checkpoint)
    edges = table(
        [(key, key + 1) for key in range(200)], "low_vertex LONG, high_vertex LONG"
    )
    labels = dict(near_duplicates._component_labels(edges).table.collect())
    assert sorted(labels) == list(range(201)) and len(set(labels.values())) == 1
    assert checkpoints[0].selectExpr(
        "spark_partition_id()"
    ).distinct().count() == default_partition_count(spark)


def test_shingles_with_colliding_hashes_are_counted_separately(documents):
    word_a, word_b = (
        "".join("ab"[(i.bit_count() + flip) % 2] for i in range(1024))
        for flip in (0, 1)
    )
    assert (
        near_duplicate_groups(documents([f"{word_a} c d e f {word_b} c d e f"]))
        .first()
        .n_shingles
        == 6
    )


def test_small_corpus_avoids_one_file_per_shuffle_partition(
    spark, documents, monkeypatch
):
    file_counts = []
    original_scratch_table = near_duplicates.scratch_table

    def spy_scratch_table(df):
        stored_df = original_scratch_table(df)
        file_counts.extend(
            [len(stored_df.inputFiles())]
            if {"copies", "count"} & set(df.columns)
            else []
        )
        return stored_df

    monkeypatch.setattr(near_duplicates, "scratch_table", spy_scratch_table)
    settings = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        groups = near_duplicate_groups(
            documents([plain.random_text(seed, 30) for seed in range(60)])
        )
        assert groups.filter("kept").count() == 60
    assert (
        len(file_counts) == 2
        and max(file_counts) <= spark.sparkContext.defaultParallelism
    )


def test_outliers_do_not_trigger_pairwise_block_comparisons_in_large_group(
    documents, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 80_000)
    monkeypatch.setattr(near_duplicates, "CROWDED_BLOCKS", 1000)
    candidate_counts = []
    original_screened = near_duplicates._screened

    def spy_screened(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_screened(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_screened", spy_screened)
    # Every twentieth page shares buckets with the others but has enough unique words to fall below the threshold.
    unique_words = [range(1 if page % 20 else 19) for page in range(400)]
    pages = [
        plain.random_text(0, 104) + "".join(f" p{page}w{word}" for word in words)
        for page, words in enumerate(unique_words)
    ]
    rows = plain.collect_sorted(near_duplicate_groups(documents(pages), 0.85))
    assert [
        (row.n_shingles, row.component_id) for row in rows
    ] == plain.near_duplicates(pages, 85)
    assert sum(row.kept for row in rows) == 21 and candidate_counts[0] < 2 * len(pages)
