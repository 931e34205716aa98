import random
from collections import defaultdict
from statistics import median

import numpy as np
import pytest

from datalathe.operators import recommendation, synthesis
from datalathe.operators.encoding import TopValueIndicators
from datalathe.operators.entity_sets import EntitySet, Relationship
from datalathe.operators.evaluation import epoch_metrics, roc_auc
from datalathe.operators.recommendation import recommend_new_items
from datalathe.operators.selection import cross_validate_forest
from datalathe.operators.synthesis import (
    Aggregate,
    Attribute,
    synthesize_deep_features,
    feature_matrix,
)
from datalathe.plans import customers, customers_sql, shoppers, shoppers_sql
from tests.helpers import assert_matches_sql, assert_rows, pairwise_auc, read_pandas

PARENT_CHILD_RELATIONSHIPS = [Relationship("parents", ["id"], "children", ["parent"])]


def test_features_are_stacked_across_relationships(table):
    relationships = [
        Relationship("a", ["k"], "b", ["k"]),
        Relationship("b", ["k", "j"], "c", ["k", "j"]),
    ]
    entities = EntitySet(
        {"c": table([(1, 1, 2), (1, 1, 3), (1, 2, 4)], "k INT, j INT, x INT")},
        relationships,
    )
    matrix = feature_matrix(
        entities,
        "a",
        ["k"],
        synthesize_deep_features(
            relationships, "a", {"c": [Attribute("x")]}, ["sum", "min"]
        ),
    )
    expected = {
        "k": 1,
        "SUM(b.SUM(c.x))": 9,
        "SUM(b.MIN(c.x))": 6,
        "MIN(b.SUM(c.x))": 4,
        "MIN(b.MIN(c.x))": 2,
    }
    assert matrix.first().asDict() == expected


def test_median_is_exact_for_hot_parent_key(table, monkeypatch, as_if_large):
    monkeypatch.setattr(synthesis, "CROWDED_PARENT", 10)
    values = {1: [random.Random(n).random() for n in range(100)], 2: [1.0, 4.0]}
    rows = [
        (parent, value)
        for parent, child_values in values.items()
        for value in child_values
    ] + [(3, None)] * 20
    tables = {
        "parents": table(zip([1, 2, 3, 4]), "id INT"),
        "children": table(rows, "parent INT, x DOUBLE"),
    }
    features = [
        Aggregate("median", "children", Attribute("x")),
        Aggregate("count", "children"),
    ]
    expected = [(1, median(values[1]), 100), (2, 2.5, 2), (3, None, 20), (4, None, 0)]
    assert_rows(
        feature_matrix(
            EntitySet(tables, PARENT_CHILD_RELATIONSHIPS), "parents", ["id"], features
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("query", "statement", "crowded_from"),
    [
        (
            shoppers.shopper_feature_synthesis,
            shoppers_sql.SHOPPER_FEATURE_SYNTHESIS,
            40,
        ),
        (shoppers.shopper_baseline_features, shoppers_sql.SHOPPER_BASELINE_FEATURES, 6),
        (
            customers.customer_feature_synthesis,
            customers_sql.CUSTOMER_FEATURE_SYNTHESIS,
            8,
        ),
    ],
    ids=["shoppers", "shoppers and orders", "customers and orders"],
)
def test_features_match_sql_for_hot_and_regular_parent_keys(
    spark, small_tables, monkeypatch, query, statement, crowded_from
):
    monkeypatch.setattr(synthesis, "CROWDED_PARENT", crowded_from)
    assert_matches_sql(query(spark, small_tables), statement, small_tables)


def test_duplicate_and_null_parent_keys_are_reported(table):
    parents = table(zip([1, 1, 2, None, None]), "id INT")
    children = table(zip([1, 9, 9, None]), "parent INT")
    tables = {"parents": parents, "children": children}
    assert_rows(
        EntitySet(tables, PARENT_CHILD_RELATIONSHIPS).validate(),
        [("parents", "children", 5, 4, 1, 1, 2, 3, False)],
    )


def test_unknown_columns_and_aggregates_are_rejected(table):
    with pytest.raises(ValueError, match="unknown columns"):
        EntitySet({"children": table([], "other INT")}, PARENT_CHILD_RELATIONSHIPS)
    with pytest.raises(ValueError, match="unknown aggregate"):
        Aggregate("average", "children")


def test_top_value_indicator_names(table):
    encoder = TopValueIndicators.fit(
        table(zip([10, 9, 9, None]), "aisle INT"), "aisle", slots=3
    )
    assert encoder.names == ["aisle = 9", "aisle = 10", None, "aisle is unknown"]


def test_roc_auc_counts_ties_as_half(table, as_if_large):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 300)
    scores = (rng.integers(0, 20, 300) + 5 * labels).astype(float)
    rows = [("mixed", *row) for row in zip(labels.tolist(), scores.tolist())] + [
        ("pure", 1, 0.5)
    ]
    auc_df = roc_auc(table(rows, "g STRING, y INT, s DOUBLE"), "y", "s", ["g"])
    assert_rows(auc_df, [("mixed", pairwise_auc(labels, scores)), ("pure", None)])


def test_best_epoch_is_earliest_with_highest_validation_accuracy(table):
    rows = [
        ("a", 1, "val", 0, 1.0, True),
        ("a", 1, "val", 0, 3.0, False),
        ("a", 1, "val", 1, 8.0, False),
    ]
    rows += [
        ("a", 2, "val", 0, 1.0, True),
        ("a", 3, "val", 0, 1.0, True),
        ("b", 1, "val", 0, 2.0, False),
    ]
    log = table(
        rows,
        "run_name STRING, epoch INT, phase STRING, batch INT, loss DOUBLE, correct BOOLEAN",
    )
    expected = [
        ("a", 1, "val", 3, 4.0, 5.0, 1 / 3, False),
        ("a", 2, "val", 1, 1.0, 1.0, 1.0, True),
        ("a", 3, "val", 1, 1.0, 1.0, 1.0, False),
        ("b", 1, "val", 1, 2.0, 2.0, 0.0, False),
    ]
    assert_rows(epoch_metrics(log), expected)


def test_cross_validation_with_single_class_has_no_auc(table):
    matrix = table([(1, 0, 1.0), (2, 0, None)], "id INT, y INT, x DOUBLE")
    cv_result = cross_validate_forest(matrix, "id", "y", ["x"], trees=3)
    assert cv_result.mean_auc is None
    assert_rows(cv_result.predictions.select("id", "probability"), [(1, 0.0), (2, 0.0)])


def test_banana_forecast_beats_baseline_on_held_out_folds(spark, medium_tables):
    lines = read_pandas(medium_tables, "order_products").dropna(subset="user_id")
    is_past = lines.order_time < "2023-03-01"
    buyers = set(lines[~is_past & (lines.product_name == "Banana")].user_id)
    result = shoppers.banana_purchase_forecast(spark, medium_tables).toPandas()
    assert dict(zip(result.user_id, result.label)) == {
        user: user in buyers for user in lines[is_past].user_id
    }
    assert np.ptp(result.fold.value_counts()) <= 1 and all(
        len(set(names)) == 10 for names in result.feature_names
    )
    fold_aucs = [
        pairwise_auc(fold.label, fold.probability) for _, fold in result.groupby("fold")
    ]
    assert (
        result.mean_auc.unique() == pytest.approx([np.mean(fold_aucs)])
        and np.mean(fold_aucs) > 0.7
    )


def test_recommendations_exclude_purchases_and_cover_all_item_blocks(
    table, monkeypatch
):
    monkeypatch.setattr(recommendation, "ITEMS_PER_SHELF", 2)
    purchases = [
        (user, item)
        for user, items in {1: "abcde", 2: "aa", 3: "bce"}.items()
        for item in items
    ]
    purchases += [(4, None), (None, "z")]
    recs = defaultdict(list)
    for row in sorted(
        recommend_new_items(
            table(purchases, "u INT, i STRING"), "u", "i", count=3, iterations=1
        ).collect()
    ):
        recs[row.u].append(row)
    assert recs.keys() == {2, 3} and {row.i for row in recs[3]} == {"a", "d"}
    assert [row.pick_no for row in recs[2]] == [1, 2, 3] and {
        row.i for row in recs[2]
    } < set("bcde")
    assert recs[2] == sorted(recs[2], key=lambda row: (-row.score, row.i))


def test_recommendations_beat_popularity_baseline(spark, medium_tables):
    lines = read_pandas(medium_tables, "order_products").dropna(
        subset=["user_id", "product_name"]
    )
    history, future = (
        lines[mask]
        for mask in (lines.order_time < "2023-03-01", lines.order_time >= "2023-03-01")
    )
    popular = (
        history.groupby("product_name")
        .user_id.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    products_by_user = history.groupby("user_id").product_name
    baseline = {
        (user, name)
        for user, products in products_by_user
        for name in popular[~popular.isin(products)][:10]
    }
    recs_df = shoppers.product_recommendations(spark, medium_tables)
    recs = {(row.user_id, row.product_name) for row in recs_df.collect()}
    future_purchases = set(zip(future.user_id, future.product_name))
    assert len(recs) == len(baseline) and not recs & set(
        zip(history.user_id, history.product_name)
    )
    assert len(recs & future_purchases) > 1.2 * len(baseline & future_purchases)


def test_recommendations_match_user_preferences_regardless_of_block_sizes(
    table, monkeypatch, request
):
    # Each user bought four of the five items in one category, and every user bought water.
    categories = {user: "tea" if user < 30 else "coffee" for user in range(70)}
    rows = [
        (user, f"{category} {i}")
        for user, category in categories.items()
        for i in range(5)
        if i != user % 5
    ]
    purchases = table(
        rows + [(user, "water") for user in categories], "user INT, item STRING"
    )
    recs = recommend_new_items(purchases, "user", "item", count=2, rank=2).collect()
    expected_top_items = {
        user: f"{category} {user % 5}" for user, category in categories.items()
    }
    assert {
        row.user: row.item for row in recs if row.pick_no == 1
    } == expected_top_items

    request.getfixturevalue("as_if_large")
    monkeypatch.setattr(recommendation, "ITEMS_PER_SHELF", 4)
    monkeypatch.setattr(recommendation, "ROWS_PER_TILE", 3)
    assert_rows(recommend_new_items(purchases, "user", "item", count=2, rank=2), recs)


def test_mode_indicator_correlations_with_banana_purchases(spark, small_tables):
    def mode(values):
        return next(iter(values.mode()), None)

    lines = (
        read_pandas(small_tables, "order_products")
        .dropna(subset="user_id")
        .drop_duplicates("order_product_id")
    )
    history = lines[lines.order_time < "2023-03-01"]
    orders = history.groupby(["user_id", "order_id"])
    by_order = (
        orders[shoppers.CATEGORY_COLUMNS]
        .agg(mode)
        .assign(day=orders.order_time.min().dt.day)
        .add_prefix("order_")
    )
    modes = (
        history.groupby("user_id")[shoppers.CATEGORY_COLUMNS]
        .agg(mode)
        .join(by_order.groupby("user_id").agg(mode))
    )
    is_buyer = modes.index.isin(
        lines.drop(history.index).query("product_name == 'Banana'").user_id
    )
    expected = []
    for feature, values in modes.items():
        top = list(
            values.value_counts()
            .sort_index()
            .sort_values(ascending=False, kind="stable")
            .index[:10]
        )
        indicators = [
            (None, ~values.isin(top)),
            *((str(value).removesuffix(".0"), values == value) for value in top),
        ]
        for slot, (category, mask) in enumerate(indicators):
            if mask.any():
                counts = int(mask.sum()), int(is_buyer[mask].sum())
                expected.append(
                    (
                        feature,
                        slot,
                        category,
                        *counts,
                        np.corrcoef(mask, is_buyer)[0, 1],
                    )
                )
    assert_rows(shoppers.banana_mode_indicators(spark, small_tables), expected)
