"""Test that approximate nearest neighbor search achieves high recall at subquadratic cost."""

import re
from collections import Counter

import numpy as np
import pytest

from datalathe.operators import neighbor_graph as descent
from datalathe.operators.neighbor_graph import build_neighbor_graph
from tests.helpers import read_pandas

VECTOR_SCHEMA = "id BIGINT, vector ARRAY<FLOAT>"


def neighbor_recall(
    rows, index_vectors: dict, query_vectors: dict | None = None
) -> float:
    """Assert that each query has ten ranked neighbors with exact cosine similarities, and return recall@10."""
    (index_ids, normalized_index), (query_ids, normalized_queries) = (
        (
            np.array(sorted(vectors)),
            np.array(
                [vectors[key] / np.linalg.norm(vectors[key]) for key in sorted(vectors)]
            ),
        )
        for vectors in (index_vectors, query_vectors or index_vectors)
    )
    similarities = np.where(
        query_ids[:, None] == index_ids,
        -np.inf,
        normalized_queries @ normalized_index.T,
    )
    assert sorted(rows) == sorted(
        rows, key=lambda row: (row[0], -row.similarity, row.neighbor_id)
    )
    assert Counter(
        query_id for query_id, _ in {(row[0], row.neighbor_id) for row in rows}
    ) == dict.fromkeys(query_ids, 10)
    query_idx = np.searchsorted(query_ids, [row[0] for row in rows])
    neighbor_idx = np.searchsorted(index_ids, [row[2] for row in rows])
    assert np.allclose(
        [row.similarity for row in rows],
        similarities[query_idx, neighbor_idx],
        rtol=1e-6,
        atol=1e-12,
    )
    return np.mean(
        similarities[query_idx, neighbor_idx]
        >= np.sort(similarities)[query_idx, -10] - 1e-9
    )


def make_low_rank_vectors(count: int, seed: int) -> dict[int, np.ndarray]:
    rng = np.random.default_rng(seed)
    return dict(
        enumerate(
            (rng.normal(size=(count, 8)) @ rng.normal(size=(8, 64)))
            .astype(np.float32)
            .astype(float)
        )
    )


@pytest.fixture
def sample_vectors(medium_tables) -> dict[int, np.ndarray]:
    embeddings = read_pandas(medium_tables, "embeddings")
    return dict(
        zip(embeddings.vec_id.tolist(), np.stack(embeddings.embedding).astype(float))
    )


def test_neighbor_graph_handles_duplicate_vectors(table, monkeypatch):
    monkeypatch.setattr(descent, "CANDIDATES_PER_TILE", 9000)
    vectors = (
        np.random.default_rng(0).normal(size=(300, 8)).astype(np.float32).astype(float)
    )
    vectors[::3] = vectors[0]
    df = table(enumerate(vectors.tolist()), VECTOR_SCHEMA)
    rows = build_neighbor_graph(df).links.collect()
    assert neighbor_recall(rows, dict(enumerate(vectors))) >= 0.9
    assert sorted(build_neighbor_graph(df.repartition(3)).links.collect()) == sorted(
        rows
    )


def test_low_rank_search_scales_subquadratically_with_bounded_replication(table):
    comparison_ratios = []
    for size in (400, 4000):
        vectors = make_low_rank_vectors(size, 0)
        edges, rounds = build_neighbor_graph(table(vectors.items(), VECTOR_SCHEMA))
        assert (
            neighbor_recall(edges.collect(), vectors) >= 0.9
            and max(stats.visits for stats in rounds) <= 31
        )
        comparison_ratios.append(sum(stats.pairs for stats in rounds) / size)
    assert comparison_ratios[1] < comparison_ratios[0] / 2


def test_neighbor_lists_grow_until_target_recall_is_reached(
    table, as_if_large, monkeypatch
):
    monkeypatch.setattr(descent, "LIST_FACTOR", 1)
    monkeypatch.setattr(descent, "GROUP_FACTOR", 1)
    vectors = dict(
        enumerate(
            np.random.default_rng(2)
            .normal(size=(300, 32))
            .astype(np.float32)
            .astype(float)
        )
    )
    edges, rounds = build_neighbor_graph(table(vectors.items(), VECTOR_SCHEMA))
    assert (
        neighbor_recall(edges.collect(), vectors) >= 0.9 and rounds[-1].list_length > 10
    )


def test_random_vectors_reach_full_recall_with_bounded_visits(table):
    vectors = dict(
        enumerate(
            np.random.default_rng(5)
            .normal(size=(3000, 64))
            .astype(np.float32)
            .astype(float)
        )
    )
    edges, rounds = build_neighbor_graph(table(vectors.items(), VECTOR_SCHEMA))
    assert (
        sum(stats.visits for stats in rounds) <= 64
        and neighbor_recall(edges.collect(), vectors) == 1
    )
