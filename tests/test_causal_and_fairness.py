import hashlib

import numpy as np
import pytest

from datalathe.operators import nearest
from datalathe.operators.causal import (
    Study,
    effect_summary,
    matching_summary,
    propensity_effect,
    propensity_matches,
)
from datalathe.operators.fairness import bias_audit
from datalathe.operators.nearest import nearest_within
from datalathe.plans import credit_fairness, training_effects
from datalathe.plans.training_effects import COMMON_CAUSES, COVARIATES
from tests.helpers import assert_rows, fit_reference_logistic, logistic, read_pandas

POINT_SCHEMA = "id INT, features ARRAY<DOUBLE>"
SCORED_SCHEMA = "id INT, treat INT, outcome DOUBLE, psm DOUBLE"


def load_valid_subjects(data_dir: str, covariates):
    subjects = (
        read_pandas(data_dir, "study_subjects")
        .dropna(subset=[*covariates, "re78"])
        .sort_values("person_id")
    )
    design_matrix = np.column_stack(
        [np.ones(len(subjects)), subjects[list(covariates)]]
    )
    return (
        subjects,
        design_matrix,
        subjects.treat.to_numpy() == 1,
        subjects.re78.to_numpy(),
    )


@pytest.mark.parametrize("points_per_cell", [100_000, 10])
def test_nearest_neighbor_matches_brute_force_with_ties_and_dense_cluster(
    table, monkeypatch, points_per_cell
):
    monkeypatch.setattr(nearest, "POINTS_PER_CELL", points_per_cell)
    monkeypatch.setattr(nearest, "MAX_CELLS", 8)
    rng = np.random.default_rng(0)
    queries, points = (
        rng.integers(0, 6, (900, 4)) * rng.choice([1.0, 1.0, 30.0], (900, 1))
        for _ in range(2)
    )
    distances = np.linalg.norm(queries[:, None] - points, axis=2)
    expected = [
        (query_id, int(row.argmin()), row.min())
        for query_id, row in enumerate(distances)
        if row.min() <= 30
    ]
    result_df = nearest_within(
        table(enumerate(queries.tolist()), POINT_SCHEMA),
        table(enumerate(points.tolist()), POINT_SCHEMA),
        30,
    )
    assert 0 < len(expected) < len(queries)
    assert_rows(result_df, expected)


def test_score_ties_resolve_to_lowest_id_and_caliper_is_inclusive(table, as_if_large):
    treated = [(7, 1, 70.0, 0.25), (5, 1, 50.0, 0.75), (9, 1, 90.0, 0.75)]
    controls = [(1, 0, 1.0, 0.5), (2, 0, 2.0, 0.25), (3, 0, 3.0, 1.25)]
    scored_df = table(treated + controls, SCORED_SCHEMA)
    expected = [(1, 5, 49.0), (2, 7, 68.0), (3, None, None)]
    assert_rows(
        propensity_matches(scored_df, max_gap=0.25).select("id", "match_id", "effect"),
        expected,
    )
    effects = [70 - 2, 50 - 1, 90 - 1, 70 - 1, 70 - 2, 70 - 3]
    assert propensity_effect(scored_df) == pytest.approx(np.mean(effects))


def test_propensity_scores_and_matches(spark, medium_tables):
    subjects, design_matrix, treated, outcome = load_valid_subjects(
        medium_tables, COVARIATES
    )
    result_pdf = (
        training_effects.ate_propensity_matching(spark, medium_tables)
        .orderBy("person_id")
        .toPandas()
    )
    scores = result_pdf.psm.to_numpy()
    assert scores == pytest.approx(
        logistic(design_matrix @ fit_reference_logistic(design_matrix[:, 1:], treated)),
        abs=1e-5,
    )
    distances = np.abs(scores[~treated, None] - scores[treated])
    effects = np.where(
        distances.min(axis=1) <= 0.01,
        outcome[treated][distances.argmin(axis=1)] - outcome[~treated],
        np.nan,
    )
    assert result_pdf.effect[~treated].to_numpy() == pytest.approx(effects, nan_ok=True)
    assert result_pdf.match_id[
        treated
    ].isna().all() and result_pdf.ate.unique() == pytest.approx([np.nanmean(effects)])


def test_two_regressions(spark, medium_tables):
    _, design_matrix, treated, outcome = load_valid_subjects(medium_tables, COVARIATES)
    predicted_treated, predicted_control = (
        design_matrix @ np.linalg.lstsq(design_matrix[group], outcome[group])[0]
        for group in (treated, ~treated)
    )
    effects = np.where(
        treated, outcome - predicted_control, predicted_treated - outcome
    )
    mean_effects = effects.mean(), effects[treated].mean(), effects[~treated].mean()
    expected = (int(treated.sum()), int((~treated).sum()), *mean_effects)
    assert_rows(training_effects.ate_two_regressions(spark, medium_tables), [expected])


def test_common_causes(spark, medium_tables):
    _, design_matrix, treated, outcome = load_valid_subjects(
        medium_tables, COMMON_CAUSES
    )
    expected_linear = np.linalg.lstsq(
        np.column_stack([treated, design_matrix]), outcome
    )[0][0]
    scores = logistic(
        (design_matrix * fit_reference_logistic(design_matrix[:, 1:], treated)).sum(
            axis=1
        )
    )
    distances = np.where(
        treated[:, None] == treated, np.inf, np.abs(scores[:, None] - scores)
    )
    is_nearest = distances == distances.min(axis=1, keepdims=True)
    expected_psm = np.mean(
        (outcome - is_nearest @ outcome / is_nearest.sum(axis=1))
        * np.where(treated, 1, -1)
    )
    n, ate_linear, ate_psm = training_effects.ate_common_causes(
        spark, medium_tables
    ).first()
    assert (n, ate_linear) == (len(outcome), pytest.approx(expected_linear))
    assert ate_psm == pytest.approx(expected_psm, abs=outcome.std() / 1000)


@pytest.mark.parametrize("treat", [0, 1])
def test_effects_are_undefined_with_one_group(table, treat):
    study = Study.declare(
        table([("p1", treat, 5.0, 1)], "who STRING, t INT, y DOUBLE, x INT"),
        "who",
        "t",
        "y",
        ["x"],
    )
    for matches in (
        study.exact_matches(),
        study.nearest_matches(9),
        propensity_matches(study.with_propensity(), 1),
    ):
        assert_rows(
            matching_summary(matches), [(1 - treat, 0, None if treat else 0.0, None)]
        )
    assert_rows(
        effect_summary(study.modelled_effects()), [(treat, 1 - treat, None, None, None)]
    )
    assert_rows(training_effects.estimate_adjusted_effects(study), [(1, None, None)])


def test_rejects_unknown_columns(table):
    with pytest.raises(ValueError, match="hisp"):
        Study.declare(
            table([], "id INT, t INT, y DOUBLE, hispan INT"), "id", "t", "y", ["hisp"]
        )


def test_reweighing_removes_statistical_parity_difference(table):
    rows = [(1, 1)] * 6 + [(1, 0)] * 2 + [(0, 1)] + [(0, 0)] * 3
    assert_rows(
        bias_audit(table(rows, "privileged INT, good INT"), "good"),
        [(8, 4, 0.75, 0.25, -0.5, 0.0)],
    )
    assert_rows(
        bias_audit(table(rows[:8], "privileged INT, good INT"), "good"),
        [(8, 0, 0.75, None, None, None)],
    )


def test_original_and_reweighed_models_match_reference(spark, medium_tables):
    required_columns = ["age", "educ", "married", "re75", "sex", "credit_good"]
    subjects = read_pandas(medium_tables, "study_subjects").dropna(
        subset=required_columns
    )
    subjects = subjects.assign(privileged=subjects.sex == "female")
    is_training = np.array(
        [
            hashlib.md5(str(person_id).encode()).hexdigest() < "b333"
            for person_id in subjects.person_id
        ]
    )
    training = subjects[is_training]
    test = subjects[~is_training]
    grouping_keys = "privileged", "credit_good", ["privileged", "credit_good"]
    group_counts, label_counts, joint_counts = (
        training.groupby(key).age.transform("size") for key in grouping_keys
    )
    expected = []
    for name, weights in (
        ("original", 1.0),
        (
            "reweighed",
            (group_counts * label_counts / joint_counts / len(training)).to_numpy(),
        ),
    ):
        features = training[credit_fairness.MODEL_FEATURES].to_numpy(float)
        coefficients = fit_reference_logistic(
            features, training.credit_good.to_numpy(), weights
        )
        predicted = (
            test[credit_fairness.MODEL_FEATURES].to_numpy(float) @ coefficients[1:]
            + coefficients[0]
            > 0
        )
        parity_difference = (
            predicted[~test.privileged].mean() - predicted[test.privileged].mean()
        )
        expected.append(
            (name, len(test), (predicted == test.credit_good).mean(), parity_difference)
        )
    assert abs(expected[1][3]) < abs(expected[0][3])
    assert_rows(credit_fairness.fair_model_comparison(spark, medium_tables), expected)
