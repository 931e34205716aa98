import math
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql.functions import col

from datalathe.operators import concordance, profiling, resampling
from datalathe.operators.resampling import (
    hypergeometric,
    median_intervals,
    permutation_test,
)
from datalathe.operators.significance import (
    chi_squared_p_value,
    normality_test,
    two_sample_tests,
)
from datalathe.plans import (
    faculty,
    geocoding,
    property_roll,
    search_experiment,
    subject_profiles,
)
from datalathe.sources.tables import load_table
from tests.helpers import assert_rows, read_pandas


@pytest.mark.parametrize("values_per_block", [1000, 2])
def test_permutation_p_value_approximates_exact_test(
    table, monkeypatch, values_per_block
):
    monkeypatch.setattr(resampling, "VALUES_PER_BLOCK", values_per_block)
    a, b = [0, 0, 0, 1, 1, 2, 3, 5], [0, 2, 3, 4, 9]
    pooled = a + b
    null_stats = [
        abs(sum(sample) * len(pooled) - sum(pooled) * len(b))
        for sample in combinations(pooled, len(b))
    ]
    exact_p = np.mean(
        np.array(null_stats) >= abs(sum(b) * len(pooled) - sum(pooled) * len(b))
    )
    df = table(
        [(v / 10, False) for v in a] + [(v / 10, True) for v in b] + [(None, True)],
        "v DOUBLE, b BOOLEAN",
    )

    (result,) = permutation_test(df, "v", col("b")).collect()
    assert (result.n_a, result.n_b, result.difference) == (8, 5, pytest.approx(0.21))
    assert result.p_value == pytest.approx(
        exact_p, abs=4 * math.sqrt(exact_p * (1 - exact_p) / 10_000)
    )
    assert (
        permutation_test(df.repartition(3), "v", col("b")).first().p_value
        == result.p_value
    )


def test_hypergeometric_above_numpy_population_limit(monkeypatch):
    rng = np.random.default_rng(0)
    draws = hypergeometric(rng, 3 * 10**11, 7 * 10**11, np.full(20_000, 5 * 10**11))
    assert draws.mean() == pytest.approx(
        1.5e11, abs=1e4
    ) and draws.var() == pytest.approx(5e11 * 0.21 / 2, rel=0.05)
    monkeypatch.setattr(resampling, "NUMPY_POPULATION_LIMIT", 0)
    frequencies = np.bincount(hypergeometric(rng, 3, 4, np.full(50_000, 3))) / 50_000
    assert frequencies == pytest.approx(
        [math.comb(3, k) * math.comb(4, 3 - k) / 35 for k in range(4)], abs=0.01
    )


def test_search_experiment_returns_nulls_for_missing_variant(table):
    log = table(
        [(False, "A", 1), (False, "B", 1), (None, "B", 1)], search_experiment.LOG_FIELDS
    )
    expected = [
        ("all", 1, 2, 1.0, 1.0, 0.0, 1.0, 1.0, False),
        ("instructors", 0, 0, *[None] * 6),
    ]
    assert_rows(search_experiment.run_permutation_tests(log), expected)


def test_search_experiment_matches_naive_permutation_test(spark, medium_tables):
    log = search_experiment.parse_search_log(
        load_table(spark, medium_tables, "search_log")
    )
    df = search_experiment.filter_participants(log).dropna(subset="search_count")
    counts, is_b = (
        np.array(column)
        for column in zip(*df.selectExpr("search_count", "search_ui = 'B'").collect())
    )
    rng = np.random.default_rng(0)
    permuted = (rng.permutation(counts) for _ in range(5000))
    null_stats = [
        abs(sample[is_b].mean() - sample[~is_b].mean()) for sample in permuted
    ]
    result = (
        search_experiment.search_ab_permutation_test(spark, medium_tables)
        .where("population = 'all'")
        .first()
    )
    expected = np.mean(np.array(null_stats) >= abs(result.difference) - 1e-12)
    assert result.difference == pytest.approx(
        counts[is_b].mean() - counts[~is_b].mean()
    )
    assert result.p_value == pytest.approx(
        expected, abs=5 * math.sqrt(expected / 5000) + 0.001
    )
    assert result.adjusted_p == min(1, 2 * result.p_value)


def test_median_intervals_match_naive_bootstrap(table, as_if_large):
    rng = np.random.default_rng(3)
    groups = {
        "even": np.arange(400.0),
        "odd": np.arange(101.0),
        "tied": np.repeat([1.0, 2.0], [90, 10]),
        "one": [7.0],
    }
    df = table(
        [(name, float(value)) for name, values in groups.items() for value in values],
        "g STRING, v DOUBLE",
    )
    results = median_intervals(df, "v", ["g"]).collect()
    assert len(results) == len(groups)
    for row in results:
        values = groups[row.g]
        low, high = np.quantile(
            np.median(rng.choice(values, (20_000, len(values))), axis=1), [0.025, 0.975]
        )
        tolerance = 1 if len(set(values)) > 2 else 0
        assert (row.n, row.median) == (len(values), np.median(values))
        assert (row.percentile_low, row.percentile_high) == pytest.approx(
            (low, high), abs=tolerance
        )
        assert row.empirical_low == 2 * row.median - row.percentile_high


def test_median_bootstrap_keeps_year_without_prices(spark, tables_folder):
    roll = [
        {
            "folio_id": 1,
            "legal_type": "STRATA",
            "current_land_value": 3,
            "current_improvement_value": 4,
        }
    ]
    result = property_roll.strata_median_bootstrap(
        spark, tables_folder(property_tax=roll)
    )
    assert_rows(result, [("current", 1, *[7.0] * 5), ("previous", 0, *[None] * 5)])


def test_ks_distance_checks_both_sides_of_each_ecdf_step(table, as_if_large):
    values = sorted([1, 1, 1, 2, 3, 3, 9, 20] * 5)
    normal = NormalDist.from_samples(values)
    ks_distance = max(
        max(normal.cdf(v) - i / 40, (i + 1) / 40 - normal.cdf(v))
        for i, v in enumerate(values)
    )
    result = normality_test(table(zip([*values, None]), "v INT"), "v")
    assert_rows(result, [(40, normal.mean, normal.stdev, ks_distance, False)])


@pytest.mark.parametrize(
    ("values", "expected"),
    [([], (0, None, None)), ([4], (1, 4.0, None)), ([4, 4], (2, 4.0, 0.0))],
)
def test_normality_requires_two_distinct_values(table, values, expected):
    assert_rows(
        normality_test(table(zip(values), "v INT"), "v"), [(*expected, None, None)]
    )


def test_two_sample_statistics_are_null_when_all_values_tie(table):
    df = table([(3, False), (3, True), (3, True)], "v INT, b BOOLEAN")
    assert_rows(two_sample_tests(df, "v", col("b")), [(1, 2, None, 1, 1.0, None)])


def test_quick_profile_approximates_exact_statistics(spark, medium_tables):
    roll = read_pandas(medium_tables, "property_tax")
    rows = property_roll.property_quick_profile(spark, medium_tables).collect()
    assert [row.column_name for row in rows] == list(roll.columns)
    for row in rows:
        values = roll[row.column_name].dropna()
        assert (row.row_count, row.missing) == (len(roll), len(roll) - len(values))
        assert row.distinct_values == pytest.approx(values.nunique(), rel=0.03)
        if values.dtype == object or row.column_name == "folio_id":
            assert row.p50 is None
        else:
            for level, estimate in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
                assert (
                    values.quantile(level - 0.005)
                    <= estimate
                    <= values.quantile(level + 0.005)
                )


def test_full_report_supports_arbitrary_column_names_and_types(table):
    rows = [
        (1.0, True, None),
        (3.0, True, None),
        (math.inf, None, None),
        (math.nan, False, None),
    ]
    report = profiling.full_report(
        table(rows, "`price.usd` DOUBLE, `on sale` BOOLEAN, value INT"), bins=2, top=1
    )
    expected = [
        ("price.usd", "double", 3, "missing", 0, None, 1, None, None),
        ("price.usd", "double", 3, "bin", 1, None, 1, 1.0, 2.0),
        ("price.usd", "double", 3, "bin", 2, None, 2, 2.0, 3.0),
        ("on sale", "boolean", 2, "missing", 0, None, 1, None, None),
        ("on sale", "boolean", 2, "value", 1, "true", 2, None, None),
        ("on sale", "boolean", 2, "other", 0, None, 1, None, None),
        ("value", "int", 0, "missing", 0, None, 4, None, None),
    ]
    assert_rows(report, expected)


def test_format_decimals_avoids_scientific_notation(table):
    formatted_df = profiling.format_decimals(
        table([(1.5e10, 2), (None, 3)], "x DOUBLE, n INT"), thousands=True
    )
    assert_rows(formatted_df, [("15,000,000,000.00", 2), (None, 3)])


def test_scatter_sample_returns_1000_complete_source_rows(spark, medium_tables):
    complete_rows = read_pandas(medium_tables, "study_subjects")[
        ["person_id", "height", "weight"]
    ].dropna()
    sample = set(
        map(
            tuple,
            subject_profiles.subject_scatter_sample(spark, medium_tables).collect(),
        )
    )
    assert len(sample) == 1000 and sample <= set(
        complete_rows.itertuples(index=False, name=None)
    )


def pairwise_kendall(x, y) -> tuple[int, float | None]:
    """Return the number of complete rows and their Kendall tau-b, computed by brute-force pairwise comparison."""
    points = np.array([x, y], dtype=float)
    points = points[:, ~np.isnan(points).any(axis=0)]
    dx, dy = (
        (axis[:, None] > axis).astype(float) - (axis[:, None] < axis) for axis in points
    )
    denominator = math.sqrt((dx * dx).sum() * (dy * dy).sum())
    return points.shape[1], (
        float((dx * dy).sum() / denominator) if denominator else None
    )


@pytest.mark.parametrize("points_per_strip", [10_000, 1])
def test_kendall_matches_brute_force(table, as_if_large, monkeypatch, points_per_strip):
    monkeypatch.setattr(concordance, "POINTS_PER_STRIP", points_per_strip)
    rng = np.random.default_rng(0)
    continuous = rng.normal(size=900)
    columns = {
        "smooth": [None, math.nan, math.inf, -0.0, 0.0, *continuous[5:].tolist()],
        "often_zero": np.maximum(rng.normal(size=900) - continuous, 0).tolist(),
        "coarse": (continuous + rng.normal(size=900)).round().tolist(),
        "constant": [1.0] * 900,
        "absent": [None] * 900,
    }
    pairs = list(combinations(columns, 2))
    df = table(zip(*columns.values()), ", ".join(f"{name} DOUBLE" for name in columns))
    expected = [(a, b, *pairwise_kendall(columns[a], columns[b])) for a, b in pairs]
    assert_rows(concordance.kendall_correlations(df, pairs), expected)


def test_subject_kendall_matrix(spark, small_tables):
    subjects = read_pandas(small_tables, "study_subjects")
    expected = [
        (a, b, *pairwise_kendall(subjects[a], subjects[b]))
        for a, b in combinations(subject_profiles.NUMERIC_COLUMNS, 2)
    ]
    assert_rows(subject_profiles.subject_kendall_matrix(spark, small_tables), expected)


def test_age_quantiles_are_paired_with_normal_quantiles(spark, small_tables):
    ages = [
        row.age
        for row in faculty.faculty_graduation_years(spark, small_tables).collect()
        if row.age
    ]
    normal = NormalDist.from_samples(ages)
    levels = [step / 20 for step in range(1, 20)]
    expected = [
        (level, float(np.quantile(ages, level)), normal.inv_cdf(level))
        for level in levels
    ]
    assert_rows(faculty.faculty_age_quantiles(spark, small_tables), expected)


def test_normal_quantiles_are_null_for_single_finite_value(table):
    df = table(zip([3.0, None, math.nan, math.inf]), "x DOUBLE")
    assert_rows(profiling.normal_quantiles(df, "x", steps=2), [(0.5, 3.0, None)])


@pytest.mark.parametrize(
    ("critical_value", "dof"), [(3.841, 1), (5.991, 2), (11.070, 5), (124.342, 100)]
)
def test_chi_squared_p_values_match_critical_value_tables(critical_value, dof):
    assert chi_squared_p_value(critical_value, dof) == pytest.approx(0.05, abs=1e-4)


def test_median_price_matrix_is_robust_to_outliers(table, as_if_large):
    sales = [
        (0.0, 0.0, 1),
        (0.1, 0.1, 3),
        (0.2, 0.0, 10**12),
        (1.0, 1.0, 4),
        (0.9, 0.8, 7),
        (None, 0.0, 5),
    ]
    points = table(sales, "lon DOUBLE, lat DOUBLE, conveyance_price BIGINT")
    assert_rows(
        geocoding.sale_price_matrix(points, 2, "median"),
        [(1, 2, [None, 5.5]), (2, 1, [3.0, None])],
    )
    with pytest.raises(ValueError, match="unknown aggregate"):
        geocoding.sale_price_matrix(points, 2, "typical")
