import random
import re
from itertools import combinations, product

import pytest

from datalathe.operators import entity_resolution, similarity
from datalathe.operators.entity_resolution import (
    LabelGroundTruth,
    PairGroundTruth,
    fit_active_learning_matcher,
)
from datalathe.operators.joins import BROADCAST_SETTING
from datalathe.operators.similarity import (
    count_token_sharing_pairs,
    jaccard_join,
    jaccard_self_join,
    token_sharing_pairs,
)
from datalathe.plans import listings
from datalathe.runtime import session_settings
from tests.helpers import assert_rows, pairwise_auc, read_pandas

TOKEN_SET_SCHEMA = "id INT, tokens ARRAY<STRING>"
POOL_SCHEMA = "id1 INT, id2 INT, similarity DOUBLE, features ARRAY<DOUBLE>"


def random_sets(seed: int, count: int = 120) -> list[tuple[int, list[str]]]:
    """Generate sets of up to 9 tokens from a 12-token vocabulary, so all tokens are frequent and many sets repeat."""
    rng = random.Random(seed)
    return [
        (record_id, sorted(rng.sample("abcdefghijkl", rng.randint(0, 9))))
        for record_id in range(count)
    ]


def filter_similar_pairs(pairs, threshold: float) -> list[tuple]:
    scored = (
        (i, j, a, b, len(set(a) & set(b)) / len(set(a) | set(b)))
        for (i, a), (j, b) in pairs
        if a and b
    )
    return [pair for pair in scored if pair[-1] >= threshold]


def shuffled_columns(plan: str) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in a formatted query plan."""
    return [
        set(re.findall(r"(\w+)#", inputs))
        for inputs in re.findall(r"\) Exchange\nInput (.*)", plan)
    ]


@pytest.fixture(params=["plain", "crowded"])
def crowding(request, monkeypatch):
    """Run a test with default skew thresholds, then with thresholds that extend some signatures and tile all duplicates."""
    if request.param == "crowded":
        monkeypatch.setattr(similarity, "CROWDED_PAIRS", 30)
        monkeypatch.setattr(similarity, "PAIRS_PER_ENTRY", 0)
        monkeypatch.setattr(similarity, "PLAIN_COPIES", 0)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_jaccard_join_matches_brute_force(table, crowding, threshold):
    left, right = random_sets(1), random_sets(2)
    result_df = jaccard_join(
        table(left, TOKEN_SET_SCHEMA), table(right, TOKEN_SET_SCHEMA), threshold
    )
    assert_rows(result_df, filter_similar_pairs(product(left, right), threshold))


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_jaccard_self_join_matches_brute_force(table, crowding, threshold):
    records = random_sets(3)
    assert_rows(
        jaccard_self_join(table(records, TOKEN_SET_SCHEMA), threshold),
        filter_similar_pairs(combinations(records, 2), threshold),
    )


def test_unselected_token_columns_are_pruned_before_shuffle(spark, table, capsys):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        jaccard_self_join(table(random_sets(3), TOKEN_SET_SCHEMA), 0.5).select(
            "id1", "id2", "jaccard"
        ).explain("formatted")
    shuffled = set().union(*shuffled_columns(capsys.readouterr().out))
    assert "id1" in shuffled and not shuffled & {"tokens1", "tokens2"}


def test_signature_extension_does_not_reshuffle_token_sets(
    spark, table, crowding, capsys
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        similarity.similar_sets(
            table(random_sets(1), TOKEN_SET_SCHEMA),
            table(random_sets(2), TOKEN_SET_SCHEMA),
            0.5,
        ).explain("formatted")
    shuffled = set().union(*shuffled_columns(capsys.readouterr().out))
    assert "signature" in shuffled and "shared" not in shuffled


@pytest.mark.parametrize("crowding", ["crowded"], indirect=True)
def test_jaccard_join_is_exact_without_broadcast(spark, table, crowding):
    left = random_sets(1, 40)
    right = random_sets(2, 40)
    with session_settings(spark, {BROADCAST_SETTING: "0"}):
        assert_rows(
            jaccard_join(
                table(left, TOKEN_SET_SCHEMA), table(right, TOKEN_SET_SCHEMA), 0.5
            ),
            filter_similar_pairs(product(left, right), 0.5),
        )


def test_only_skewed_signatures_use_tiled_join(table, monkeypatch):
    original_join = similarity.tiled_join
    tiled_row_counts = []

    def spy_tiled_join(large_df, *args, **kwargs):
        tiled_row_counts.append(large_df.count())
        return original_join(large_df, *args, **kwargs)

    monkeypatch.setattr(similarity, "CROWDED_PAIRS", 30)
    monkeypatch.setattr(similarity, "tiled_join", spy_tiled_join)
    # Six sets sharing a token yield 36 pairs, above the skew threshold; five yield 25, below it.
    rows = [(i, ["six" if i < 6 else "five", f"x{i}"]) for i in range(11)]
    assert_rows(
        jaccard_self_join(table(rows, TOKEN_SET_SCHEMA), 0.3),
        filter_similar_pairs(combinations(rows, 2), 0.3),
    )
    assert tiled_row_counts == [6]


def test_jaccard_joins_handle_null_and_duplicate_ids_and_skip_records_without_tokens(
    table, crowding
):
    ab, abc = ["a", "b"], ["a", "b", "c"]
    rows = [(1, ab), (1, ab), (2, ab), (2, abc), (None, abc), (3, []), (4, None)]
    df = table(rows, TOKEN_SET_SCHEMA)
    assert_rows(
        jaccard_join(df, df, 0.5), filter_similar_pairs(product(rows, rows), 0.5)
    )
    expected_self_join = [(1, 2, 1.0), (1, 2, 2 / 3), (1, 1, 2 / 3), (2, 2, 2 / 3)] * 2
    assert_rows(
        jaccard_self_join(df, 0.5).select("id1", "id2", "jaccard"), expected_self_join
    )


def test_jaccard_self_join_handles_hash_collisions(table):
    # Spark's hash functions skip null elements, so the first two sets collide.
    rows = [(1, ["a", "b"]), (2, [None, "a", "b"]), (3, ["a", "b", "c", "d"])]
    assert_rows(
        jaccard_self_join(table(rows, TOKEN_SET_SCHEMA), 0.5),
        filter_similar_pairs(combinations(rows, 2), 0.5),
    )


@pytest.mark.parametrize("threshold", [0, -1, 1.01])
def test_rejects_out_of_range_threshold(table, threshold):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_self_join(table([], TOKEN_SET_SCHEMA), threshold)


def test_token_sharing_pairs_are_listed_counted_and_estimated(table):
    left, right = random_sets(4), random_sets(5)
    expected = [pair[:4] for pair in filter_similar_pairs(product(left, right), 1e-9)]
    dfs = table(left, TOKEN_SET_SCHEMA), table(right, TOKEN_SET_SCHEMA)
    assert_rows(token_sharing_pairs(*dfs), expected)
    assert count_token_sharing_pairs(*dfs) == len(expected)
    assert count_token_sharing_pairs(*dfs, sample_size=4000) == pytest.approx(
        len(expected), rel=0.04
    )
    assert count_token_sharing_pairs(dfs[0], table([], TOKEN_SET_SCHEMA)) == 0


def test_funnel_includes_listings_without_tokens_in_total_pair_count(
    spark, tables_folder
):
    titles = [
        ("a", "x y"),
        ("a", None),
        ("b", "x y z"),
        ("b", "y p q r"),
        ("b", "other"),
    ]
    rows = [
        {"listing_id": i, "shop": shop, "title": title}
        for i, (shop, title) in enumerate(titles)
    ]
    assert_rows(
        listings.catalog_filter_funnel(spark, tables_folder(product_listings=rows)),
        [(6, 2, 1)],
    )


def test_duplicates_are_counted_and_scored_without_materializing_pairs(
    spark, tables_folder
):
    num_duplicates = 100_000
    rows = [
        {
            "listing_id": i,
            "shop": "ab"[i % 2],
            "title": "red kettle",
            "true_product": i // 4,
        }
        for i in range(2 * num_duplicates)
    ]
    data_dir = tables_folder(
        product_listings=[
            *rows,
            {"listing_id": -1, "shop": "b", "title": "Kettle, red, large"},
        ]
    )
    num_predicted = num_duplicates * (num_duplicates + 1)
    num_true = 2 * num_duplicates
    assert_rows(
        listings.catalog_filter_funnel(spark, data_dir),
        [(num_predicted, num_predicted, num_predicted)],
    )
    metrics = (num_true / num_predicted, 1.0, 2 * num_true / (num_predicted + num_true))
    assert_rows(
        listings.catalog_match_quality(spark, data_dir),
        [(num_predicted, num_true, num_true, *metrics)],
    )


def test_pair_features_handle_null_empty_and_duplicate_listings_without_extra_shuffle(
    table, as_if_large, capsys
):
    rows = [
        (1, "Red kettle", "Acme", None, 10.0),
        (2, "red kettle, größe", "ACME Inc", "", 20.0),
        (2, "red kettle, größe", "ACME Inc", "", 20.0),
        (3, None, " - ", "steel", None),
        (4, "", None, "Steel lid", 5.0),
        (None, "red kettle", "Acme", "steel", 1.0),
    ]
    listings_df = table(
        rows,
        "listing_id INT, title STRING, manufacturer STRING, description STRING, price DOUBLE",
    )
    features_df = listings.with_pair_features(
        table([(1, 2), (3, 4), (1, None), (1, 9)], "id1 INT, id2 INT"), listings_df
    )
    features_df.explain("formatted")
    assert_rows(
        features_df,
        [*[(1, 2, 2 / 3, 0.5, 0.0, 10 / 17, 0.5)] * 2, (3, 4, 0.0, 0.0, 0.5, 0.0, 0.0)],
    )
    plan = re.sub(r"#\d+", "", capsys.readouterr().out)
    assert set(re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan)) == {
        "id1",
        "id2",
    }


def test_label_and_pair_ground_truth_agree(table):
    label_truth = LabelGroundTruth(
        table(
            [(1, 7), (2, 7), (3, 7), (4, None), (5, None), (6, 8)], "id INT, entity INT"
        )
    )
    pair_truth = PairGroundTruth(
        table([(2, 1), (1, 2), (1, 3), (3, 2)], "id1 INT, id2 INT"), unordered=True
    )
    candidate_pairs = [(1, 2), (4, 5), (3, 6), (2, 3)]
    for ground_truth in (label_truth, pair_truth):
        assert ground_truth.are_matches(candidate_pairs) == [True, False, False, True]
        assert_rows(
            ground_truth.quality(table(candidate_pairs, "id1 INT, id2 INT")),
            [(4, 3, 2, 0.5, 2 / 3, 4 / 7)],
        )
        assert_rows(
            ground_truth.quality(table([], "id1 INT, id2 INT")),
            [(0, 3, 0, 0.0, 0.0, 0.0)],
        )


@pytest.mark.parametrize(
    "second_id, key_type", [(["c"], "bigint"), (["a", None], "array<string>")]
)
def test_array_ids_use_hashed_join_keys_unless_hashes_collide(
    table, monkeypatch, second_id, key_type
):
    schema = "id ARRAY<STRING>, entity INT"
    original_join = entity_resolution.tiled_join
    key_types = []

    def spy_tiled_join(pairs_df, *args, **kwargs):
        key_types.extend(dtype for _, dtype in pairs_df.select("id1", "id2").dtypes)
        return original_join(pairs_df, *args, **kwargs)

    monkeypatch.setattr(entity_resolution, "tiled_join", spy_tiled_join)
    left = table(
        [(["a"], 1), (["a"], 1), (["a"], None), (second_id, 2), ([], 1), (None, 2)],
        schema,
    )
    right = table([(["b"], 1), (["b"], 2), (["b"], None), ([], 3), (None, 1)], schema)
    pairs = [(["a"], ["b"]), (second_id, ["b"]), ([], []), (None, ["b"]), (["a"], None)]
    metrics_df = LabelGroundTruth(left, right).quality(
        table(pairs, "id1 ARRAY<STRING>, id2 ARRAY<STRING>")
    )
    assert_rows(metrics_df, [(13, 8, 3, 3 / 13, 3 / 8, 6 / 21)])
    assert key_types == [key_type, "bigint"]


def test_active_learner_queries_only_near_decision_boundary_after_seeding(table):
    queried_ids = []

    def are_matches(pairs):
        queried_ids.extend(id1 for id1, _ in pairs)
        return [id1 >= 50 for id1, _ in pairs]

    _, pairs = fit_active_learning_matcher(
        table([(n, n + 100, n / 100, [n / 100, 1.0]) for n in range(100)], POOL_SCHEMA),
        are_matches,
    )
    assert sorted(queried_ids[:10]) == [*range(5), *range(95, 100)]
    assert len(set(queried_ids)) == len(queried_ids) == 15 and all(
        30 < id1 < 70 for id1 in queried_ids[10:]
    )
    assert sum(row.is_match == (row.id1 >= 50) for row in pairs.collect()) >= 90


@pytest.mark.parametrize("pair_count", [0, 3, 12])
def test_active_learner_handles_small_single_class_pool(table, pair_count):
    pool_df = table([(n, n + 100, 1.0, [1.0]) for n in range(pair_count)], POOL_SCHEMA)
    rows = fit_active_learning_matcher(
        pool_df, lambda pairs: [True] * len(pairs)
    ).pairs.collect()
    assert len(rows) == pair_count and all(row.label and row.is_match for row in rows)


def test_active_learner_detects_duplicate_listings_with_fifteen_labels(
    spark, medium_tables
):
    products = (
        read_pandas(medium_tables, "product_listings")
        .set_index("listing_id")
        .true_product
    )
    rows = listings.active_learning_dedupe(spark, medium_tables).collect()
    true_labels = [products[row.id1] == products[row.id2] for row in rows]
    assert sorted(row.asked_round for row in rows if row.label is not None) == [
        0
    ] * 10 + [1, 2, 3, 4, 5]
    assert all(
        row.label in (None, true_label) for row, true_label in zip(rows, true_labels)
    )
    assert pairwise_auc(true_labels, [row.probability for row in rows]) > 0.8
