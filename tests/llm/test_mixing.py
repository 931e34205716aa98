"""Tests for source mixing: per-source token targets, block contents and reproducible random sampling."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from datalathe.llm import queries
from datalathe.llm.mixing import mix_sources, permuted_index
from datalathe.runtime import session_settings
from tests.helpers import read_pandas
from tests.llm import plain

DOCUMENT = "doc_id LONG, source STRING, text STRING"
WEIGHT = "source STRING, weight DOUBLE"


def reference_targets(sizes: dict, weights: dict, budget: float, epochs: int) -> dict:
    """Allocate the token budget by weight, capping sources at the epoch limit and redistributing the excess."""
    capped = {}
    while uncapped := {
        source: weights[source]
        for source in sizes
        if source not in capped and weights.get(source)
    }:
        scale = (budget - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            source: epochs * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > epochs * sizes[source]
        }
        if not newly_capped:
            return (
                dict.fromkeys(sizes, 0)
                | capped
                | {source: scale * weight for source, weight in uncapped.items()}
            )
        capped |= newly_capped
    return dict.fromkeys(sizes, 0) | capped


def test_permuted_index_is_key_dependent_permutation_for_each_size(spark):
    indices = spark.range(2).selectExpr(
        "id AS key", "explode(array(1, 2, 7, 1000)) AS size"
    )
    indices = indices.selectExpr("*", "explode(sequence(0, size - 1)) AS index")
    permutations = defaultdict(list)
    for key, size, _, permuted in indices.select(
        "*", permuted_index(*map(col, ["index", "size", "key"]))
    ).collect():
        permutations[key, size].append(permuted)
    assert all(
        sorted(permutation) == list(range(size))
        for (_, size), permutation in permutations.items()
    )
    assert (
        abs(
            np.corrcoef([range(1000), permutations[0, 1000], permutations[1, 1000]])
            - np.eye(3)
        ).max()
        < 0.1
    )


def test_block_tokens_match_spans_and_meet_source_targets(spark, table, as_if_large):
    sources = ["hot"] * 6 + ["small", "middle", "middle", None, "unweighted"]
    rows = [
        (n, sources[n % 11], plain.random_text(n, n * 7 % 90).replace(" w1", "\t\n w1"))
        for n in range(220)
    ]
    weights = {"hot": 3.0, "small": 9.0, "middle": 2.0, None: 1.0}
    words = {n: text.split() for n, _, text in rows}
    settings = {
        "budget_share": 1.2,
        "max_epochs": 2,
        "block_length": 8,
        "blocks_per_shard": 50,
    }
    mix = mix_sources(table(rows, DOCUMENT), table(weights.items(), WEIGHT), **settings)
    blocks = sorted(mix.shards().collect())
    sampled = defaultdict(Counter)
    assert [block.shard * 50 + block.slot for block in blocks] == list(
        range(len(blocks))
    )
    for block in blocks:
        positions = [
            (span.doc_id, span.first + offset)
            for span in block.spans
            for offset in range(span.length)
        ]
        assert block.tokens.split(" ") == [
            words[doc_id][position] for doc_id, position in positions
        ]
        assert len(positions) == block.n_tokens and {
            rows[doc_id][1] for doc_id, _ in positions
        } == {block.source}
        sampled[block.source].update(positions)
    assert sum(block.n_tokens != 8 for block in blocks) <= 2 * len(weights)

    sizes = {
        source: sum(len(words[n]) for n, doc_source, _ in rows if doc_source == source)
        for source in sources
    }
    for source, target in reference_targets(
        sizes, weights, 1.2 * sum(sizes.values()), 2
    ).items():
        assert sampled[source].total() == round(target) and len(sampled[source]) == min(
            round(target), sizes[source]
        )
        assert max(sampled[source].values(), default=0) <= 2

    hot_counts = np.bincount(
        [block.shard for block in blocks if block.source == "hot"]
    )[:-3]
    hot_fraction = sum(block.source == "hot" for block in blocks) / len(blocks)
    assert 0.4 < hot_counts.var() / (50 * hot_fraction * (1 - hot_fraction)) < 2
    with session_settings(spark, {"spark.sql.shuffle.partitions": "9"}):
        rerun = mix_sources(
            table(rows[::-1], DOCUMENT), table(weights.items(), WEIGHT), **settings
        )
        assert sorted(rerun.shards().collect()) == blocks


def test_mixes_token_ids_until_all_sources_reach_max_epochs(table):
    rows = [(0, "a", [1, 2, 3]), (1, "a", None), (2, "b", [4, 5, 6, 7, 8])]
    docs = table(rows, "doc_id INT, source STRING, ids ARRAY<INT>")
    mix = mix_sources(
        docs,
        table([("a", 1.0), ("b", 1.0)], WEIGHT),
        9,
        max_epochs=3,
        block_length=2,
        column="ids",
    )
    assert Counter(
        token for block in mix.shards().collect() for token in block.tokens
    ) == dict.fromkeys(range(1, 9), 3)


def test_edge_case_rows_are_treated_as_separate_documents(table):
    long_text = plain.random_text(0, 200_000)
    rows = [
        (1, "a", None),
        (2, "a", " \n"),
        (3, "a", "x y"),
        (3, "a", "x y"),
        (3, "a", "z z"),
        (None, None, "v\vw"),
    ]
    rows += [(4, "a", long_text), (5, "empty", ""), (6, "broken", "u")]
    docs = table(rows, DOCUMENT).select(
        "*", *(lit(0).alias(name) for name in ["size", "origin", "tokens", "a.b"])
    )
    weights = table(
        [
            ("a", 1.0),
            ("a", 1.0),
            (None, 2.0),
            ("empty", 2.0),
            ("broken", np.nan),
            ("x", None),
        ],
        WEIGHT,
    )
    usage = mix_sources(docs, weights, budget_share=3, max_epochs=2).usage().collect()
    sizes = [0, 0, 2, 2, 1, 2, 200_000, 0]
    expected = [(row[0], size, 2 * size) for row, size in zip(rows, sizes)] + [
        (6, 1, 0)
    ]
    assert Counter((row.doc_id, row["size"], row.taken) for row in usage) == Counter(
        expected
    )


def test_empty_input_produces_empty_mix(table):
    mix = mix_sources(table([], DOCUMENT), table([("a", 1.0)], WEIGHT))
    assert mix.usage().collect() == mix.shards().collect() == []


def test_sample_corpus_mix_matches_reference_targets(spark, medium_tables):
    docs = read_pandas(medium_tables, "documents")
    actual = queries.source_mix(spark, medium_tables).toPandas()
    docs["size"] = [
        len(re.findall(plain.NON_WHITESPACE_PATTERN, text)) for text in docs.text
    ]
    sizes = docs.groupby("source")["size"].sum().to_dict()
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = reference_targets(sizes, weights, 1.5 * sum(sizes.values()), 2)
    assert sorted(zip(actual.doc_id, actual["size"])) == sorted(
        zip(docs.doc_id, docs["size"])
    )
    assert (actual.source_size == actual.source.map(sizes)).all() and np.allclose(
        actual.target, actual.source.map(targets)
    )
    assert actual.groupby("source").taken.sum().to_dict() == pytest.approx(
        targets, abs=0.501
    )
    assert (actual.taken <= 2 * actual["size"]).all()
