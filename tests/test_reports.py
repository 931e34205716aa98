"""Test the property, subject and listing reports against pandas and on empty tables."""

from itertools import combinations, permutations

import numpy as np
import pandas as pd
import pytest

from datalathe.operators.pair_views import pair_views
from datalathe.plans import (
    credit_fairness,
    forest_cover,
    listings,
    property_roll,
    subject_profiles,
    valuation,
)
from tests.helpers import assert_rows, read_pandas

QUARTILES = [0.25, 0.5, 0.75]


@pytest.fixture(scope="module")
def roll(small_tables) -> pd.DataFrame:
    return read_pandas(small_tables, "property_tax").drop(columns="folio_id")


@pytest.fixture(scope="module")
def houses(medium_tables) -> pd.DataFrame:
    roll = read_pandas(medium_tables, "property_tax")
    roll["price"] = (roll.current_land_value + roll.current_improvement_value) / 1e6
    filtered = roll[
        roll.property_postal_code.str.startswith("V6A", na=False)
        & (roll.year_built >= 1900)
    ]
    return filtered[["year_built", "price"]].dropna()


def reference_correlations(pair: pd.DataFrame) -> tuple:
    correlations = (
        values.corr().iloc[0, 1] for values in (pair, pair.round(12).rank())
    )
    return tuple(None if np.isnan(value) else value for value in correlations)


def reference_pair_views(pdf: pd.DataFrame) -> list[tuple]:
    numeric_cols = set(pdf.select_dtypes("number"))
    bins = {}
    labels = {}
    views = []
    for name, values in pdf.items():
        if name in numeric_cols:
            bins[name] = np.ceil(
                10 * (values - values.min()) / (np.ptp(values.dropna()) or 1)
            ).clip(lower=1)
        else:
            top = (
                values.value_counts()
                .sort_index()
                .sort_values(ascending=False, kind="stable")
                .index[:10]
            )
            bins[name], labels[name] = pd.Series(top.get_indexer(values) + 1), dict(
                enumerate(top, 1)
            )
    for a, b in permutations(pdf, 2):
        pair = pdf[[a, b]].dropna()
        correlations = (
            reference_correlations(pair) if {a, b} <= numeric_cols else (None, None)
        )
        for bin_id, group in pair.groupby(bins[a]):
            counts = np.bincount(
                bins[b][group.index].astype(int), minlength=11
            ).tolist()
            quartiles = (
                group[b].quantile(QUARTILES) if b in numeric_cols else [None] * 3
            )
            views.append(
                (
                    a,
                    b,
                    int(bin_id),
                    labels.get(a, {}).get(bin_id),
                    len(group),
                    counts,
                    *quartiles,
                    *correlations,
                )
            )
    return views


def test_pair_report(spark, small_tables, roll):
    assert_rows(
        property_roll.property_pair_report(spark, small_tables),
        reference_pair_views(roll),
    )


def test_pair_views_handle_constant_infinite_and_null_columns(table):
    rows = [
        (1.0, 7, "x", None),
        (np.inf, 7, "y", None),
        (3.0, None, "x", None),
        (np.nan, 7, None, None),
    ]
    views = pair_views(
        table(rows, "`a.b` DOUBLE, slot INT, text STRING, nothing DOUBLE")
    )
    cleaned_pdf = pd.DataFrame(
        {
            "a.b": [1, None, 3, None],
            "slot": [7, 7, None, 7],
            "text": ["x", "y", "x", None],
        }
    )
    assert_rows(views, reference_pair_views(cleaned_pdf))


def test_summary_statistics(spark, small_tables, roll):
    expected = [
        (name, int(count), *stats)
        for name, count, *stats in roll.describe().T.itertuples()
    ]
    assert_rows(property_roll.property_describe(spark, small_tables), expected)


def test_price_distribution(spark, small_tables, roll):
    prices = (roll.current_land_value + roll.current_improvement_value).dropna()
    m2, m3, m4 = (((prices - prices.mean()) ** power).mean() for power in (2, 3, 4))
    _, q1, _, q3, _ = quantiles = prices.quantile([0.05, *QUARTILES, 0.95])
    inliers = prices[prices.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
    expected = (
        len(prices),
        m3 / m2**1.5,
        m4 / m2**2 - 3,
        *quantiles,
        inliers.min(),
        inliers.max(),
        len(prices) - len(inliers),
    )
    assert_rows(
        property_roll.property_price_distribution(spark, small_tables), [expected]
    )


def test_price_trends(spark, medium_tables, houses):
    trends = {
        level: houses.groupby("year_built").price.quantile(level).reset_index()
        for level in QUARTILES
    }
    expected = [
        (int(100 * level), len(trend), *reference_correlations(trend))
        for level, trend in trends.items()
    ]
    assert_rows(property_roll.price_year_correlation(spark, medium_tables), expected)


def test_hexbin_assigns_houses_to_nearest_centre(spark, medium_tables, houses):
    points = (
        (houses - houses.min()) / (houses.max() - houses.min()) * [20, 11]
    ).to_numpy()
    centres = np.array([(x, y) for x in range(42) for y in range(24) if x % 2 == y % 2])
    nearest = (
        (np.square(points[:, None] - centres / 2) @ [1, 3]).round(12).argmin(axis=1)
    )
    expected = [
        (*centres[cell].tolist(), int(count))
        for cell, count in zip(*np.unique_counts(nearest))
    ]
    assert_rows(
        property_roll.price_year_hexbin(spark, medium_tables).select(
            "hex_x", "hex_y", "houses"
        ),
        expected,
    )


def test_sale_prices_by_deciles(spark, small_tables, roll):
    sales = roll[["floor_area", "year_built", "conveyance_price"]].dropna()
    bins = [
        1 + 10 * (sales[name].rank(method="min") - 1) // len(sales)
        for name in ("floor_area", "year_built")
    ]
    cells = sales.groupby([deciles.to_numpy() for deciles in bins])
    expected = [
        (*map(int, cell), len(group), *group.mean(), group.conveyance_price.median())
        for cell, group in cells
    ]
    assert_rows(property_roll.conveyance_price_relations(spark, small_tables), expected)


def test_price_estimates_approximate_held_out_sales(spark, large_tables):
    rows = valuation.property_price_estimates(spark, large_tables).toPandas()
    test = rows[rows.split_name == "test"]
    assert len(rows) == len(read_pandas(large_tables, "property_tax"))
    assert (
        rows.estimate.between(1, 1e12).all()
        and (test.estimate / test.conveyance_price - 1).abs().median() < 0.2
    )


def test_correlation_matrix(spark, small_tables):
    subjects = read_pandas(small_tables, "study_subjects")[
        ["age", "educ", "height", "re74", "re75", "re78", "weight"]
    ]
    subsets = {
        "all": subjects,
        "filtered": subjects.query("weight <= 150 and height <= 200"),
    }
    pairs = [
        (name, pdf[list(pair)].dropna())
        for name, pdf in subsets.items()
        for pair in combinations(subjects, 2)
    ]
    expected = [
        (name, *pair.columns, len(pair), *reference_correlations(pair))
        for name, pair in pairs
    ]
    assert_rows(
        subject_profiles.subject_correlation_matrix(spark, small_tables), expected
    )


def test_most_reviewed_listings(spark, small_tables):
    reviewed = read_pandas(small_tables, "product_listings").dropna(
        subset=["category", "review_count"]
    )
    groups = reviewed.sort_values(
        ["review_count", "listing_id"], ascending=[False, True]
    ).groupby(["shop", "category"])
    expected = [
        (*key, int(group.listing_id.iloc[0]), len(group)) for key, group in groups
    ]
    top_reviewed_df = listings.listing_top_reviewed(spark, small_tables)
    assert_rows(
        top_reviewed_df.select("shop", "category", "listing_id", "listings"), expected
    )


def test_title_lookup_returns_all_ids_sorted_for_hot_key(
    spark, tables_folder, as_if_large, monkeypatch
):
    monkeypatch.setattr(listings, "ID_BITS_PER_PIECE", 4)
    ids = np.random.default_rng(0).permutation(range(-300, 300)).tolist()
    offers = [
        dict(
            listing_id=n,
            shop="b",
            title="CABLE ",
            review_count=abs(n) % 100,
            price=float(n),
        )
        for n in ids
    ]
    lookups = [
        dict(listing_id=1000 + n, shop="a", title=title)
        for n, title in enumerate(["Cable", "Plug", " "])
    ]
    result = listings.listing_title_lookup(
        spark, tables_folder(product_listings=offers + lookups)
    )
    assert_rows(
        result, [("cable", 600, sorted(ids), None, -299.0), ("plug", 0, [], None, None)]
    )


def test_empty_tables_produce_empty_or_null_reports(spark, tables_folder):
    folder = tables_folder(
        forest_cover=[],
        study_subjects=[],
        property_tax=[{"folio_id": 1}],
        postal_lines=[],
    )
    assert forest_cover.cover_split_and_scale(spark, folder).collect() == []
    null_metrics = [(model, 0, None, None) for model in ("original", "reweighed")]
    assert_rows(credit_fairness.fair_model_comparison(spark, folder), null_metrics)
    assert_rows(
        property_roll.price_year_correlation(spark, folder),
        [(level, 0, None, None) for level in (25, 50, 75)],
    )
    assert_rows(
        valuation.property_price_estimates(spark, folder),
        [(1, "unsold", None, None, None, None)],
    )
