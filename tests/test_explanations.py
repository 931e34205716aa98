import numpy as np
import pytest

from datalathe.operators import explanation
from datalathe.operators.classifiers import as_predictor
from datalathe.plans import forest_cover
from datalathe.runtime import session_settings
from datalathe.sources.tables import COVER_FEATURES, load_table
from tests.helpers import fit_reference_logistic, logistic


@pytest.fixture(scope="module")
def cells(spark, medium_tables):
    return forest_cover.split_labelled_cells(
        load_table(spark, medium_tables, "forest_cover")
    ).checkpointed()


@pytest.fixture(scope="module")
def models(cells):
    return cells.fit_black_boxes()


def collect_features_and_labels(df) -> tuple[np.ndarray, np.ndarray]:
    pdf = df.orderBy("cell_id").toPandas()
    return np.stack(pdf.features), pdf.cover_type.to_numpy()


def test_logistic_model_minimises_loss_and_contributions_are_additive(cells):
    features, labels = collect_features_and_labels(cells.training)

    def objective(weights: np.ndarray) -> float:
        margins = features @ weights[1:] + weights[0]
        return (
            np.logaddexp(0, (1 - 2 * labels) * margins).sum()
            + weights[1:] @ weights[1:] / 2
        )

    model = cells.fit_transparent()
    coefficients_pdf = cells.coefficients(model).toPandas().set_index("feature")
    fitted_weights = coefficients_pdf.coefficient[
        ["intercept", *COVER_FEATURES]
    ].to_numpy()
    assert objective(fitted_weights) < 1.0001 * objective(
        fit_reference_logistic(features, labels, penalty=1)
    )
    assert not fitted_weights[1:][features.std(axis=0) == 0].any()
    assert (
        coefficients_pdf.dropna()
        .sort_values("size_rank")
        .coefficient.abs()
        .is_monotonic_decreasing
    )

    by_cell = cells.contributions(model).toPandas().groupby("cell_id")
    expected = logistic(
        collect_features_and_labels(cells.test)[0] @ fitted_weights[1:]
        + fitted_weights[0]
    )
    assert logistic(
        by_cell.contribution.sum() + model.intercept
    ).to_numpy() == pytest.approx(expected)
    assert by_cell.probability.first().to_numpy() == pytest.approx(expected)


def test_black_box_models_are_accurate_and_match_exported_predictors(cells, models):
    features, labels = collect_features_and_labels(cells.test)
    for name, group in (
        cells.test_predictions(models).orderBy("cell_id").toPandas().groupby("model")
    ):
        assert (group.predicted == labels).mean() > 0.72
        assert as_predictor(models[name])(features) == pytest.approx(
            group.probability.to_numpy(), abs=1e-12
        )


def test_permutation_importance_is_highest_for_elevation_and_zero_for_constant_features(
    cells, models
):
    features, labels = collect_features_and_labels(cells.test)
    for name, group in cells.permutation_importance(models).toPandas().groupby("model"):
        group = group.set_index("feature").loc[COVER_FEATURES]
        probabilities = as_predictor(models[name])(features)
        base_loss = -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()
        assert group.base_loss.to_numpy() == pytest.approx(base_loss)
        assert group.importance_rank["elevation"] == 1 and sorted(
            group.importance_rank
        ) == list(range(1, 55))
        assert not group.importance[features.std(axis=0) == 0].any()


def test_permutation_uses_each_value_exactly_once(table):
    df = table(
        [(row_id, 1, [(row_id + 1) / 60]) for row_id in range(50)],
        "id INT, y INT, features ARRAY<DOUBLE>",
    )
    (result,) = explanation.permutation_importance(
        df, "id", "y", {"echo": lambda features: features[:, 0]}
    ).collect()
    assert result.importance == pytest.approx(0, abs=1e-12)


def test_permutation_moves_each_value_once_across_batches_and_cycles(
    spark, table, monkeypatch
):
    monkeypatch.setattr(explanation, "CYCLE_ROWS_PER_CYCLE", 6)
    rows = [(row_id, 1, [(row_id + 1) / 120] * 2) for row_id in range(100)]
    models = {
        "echo": lambda x: x[:, 0],
        "moved": lambda x: np.where(x[:, 0] == x[:, 1], 0.5, 0.25),
    }
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        df = table(rows, "id INT, y INT, features ARRAY<DOUBLE>")
        results = (
            explanation.permutation_importance(df, "id", "y", models)
            .where("feature_no = 0")
            .collect()
        )
    assert {row.model: row.importance for row in results} == pytest.approx(
        {"echo": 0, "moved": np.log(2)}, abs=1e-12
    )


def test_partial_dependence_matches_mean_prediction_at_each_grid_value(cells, models):
    curve = cells.partial_dependence(models, ["elevation", "slope"]).where(
        "model = 'neural' AND feature = 'slope'"
    )
    curve = curve.orderBy("grid_no").toPandas()
    grid = np.linspace(
        *np.quantile(
            collect_features_and_labels(cells.training)[0][:, 2], [0.05, 0.95]
        ),
        20
    )
    features = collect_features_and_labels(cells.test)[0]
    predict = as_predictor(models["neural"])
    expected = [
        predict(np.where(np.arange(54) == 2, value, features)).mean() for value in grid
    ]
    assert curve.mean_probability.tolist() == pytest.approx(expected)
    assert curve.grid_value.to_numpy() == pytest.approx(
        cells.scaler.minimums[2] + grid * cells.scaler.ranges[2]
    )


def test_global_surrogates_report_correct_fidelity(cells, models):
    features = collect_features_and_labels(cells.test)[0]
    for name, group in cells.global_surrogates(models).toPandas().groupby("model"):
        weights = group.set_index("feature").coefficient
        surrogate_predictions = (
            features @ weights[COVER_FEATURES].to_numpy() + weights["intercept"] > 0
        )
        fidelity = (
            surrogate_predictions == (as_predictor(models[name])(features) > 0.5)
        ).mean()
        assert (
            group.fidelity.unique() == pytest.approx([fidelity])
            and fidelity > 0.8
            and weights["elevation"] > 0
        )


def test_shapley_values_are_additive_and_zero_for_unused_features(cells, models):
    result_pdf = cells.shapley_values(models["boosted"]).toPandas()
    values = np.stack(result_pdf.shapley)
    assert values.sum(axis=1) == pytest.approx(
        (result_pdf.probability - result_pdf.base_value).to_numpy(), abs=1e-12
    )
    assert not values[:, models["boosted"].featureImportances.toArray() == 0].any()
    assert np.abs(values).mean(axis=0).argmax() == 0
    training_mean = as_predictor(models["boosted"])(
        collect_features_and_labels(cells.training)[0]
    ).mean()
    assert result_pdf.base_value[0] == pytest.approx(training_mean, abs=0.01)


def test_shapley_values_split_an_interaction_evenly(table):
    df = table([(1, [1.0, 1.0, 1.0, 1.0])], "id INT, features ARRAY<DOUBLE>")
    result_df = explanation.shapley_values(
        df, "id", lambda x: x[:, 0] * x[:, 1] / 2 + x[:, 2] / 10, np.zeros((1, 4))
    )
    assert result_df.first().shapley == pytest.approx([0.25, 0.25, 0.1, 0.0])


def test_local_surrogates_recover_a_linear_model(table):
    df = table([(1, [0.2, 0.9, 0.5])], "id INT, features ARRAY<DOUBLE>")
    row = explanation.local_surrogates(
        df, "id", lambda x: x @ [0.4, -0.1, 0.3], np.array([0.5, 2.0, 0.0])
    ).first()
    assert row.weights == pytest.approx([0.2, -0.2, 0.0], abs=1e-9)
    assert row.weight_spread == pytest.approx([0, 0, 0], abs=1e-9)
    assert (row.local_fit, row.stability) == pytest.approx((1, 1))


def test_local_surrogates_sample_only_zero_or_one_for_binary_features(table):
    def predict(features: np.ndarray) -> np.ndarray:
        return np.where(np.isin(features[:, 1], [0, 1]), features @ [0.4, 0.3], np.nan)

    df = table([(1, [0.2, 1.0])], "id INT, features ARRAY<DOUBLE>")
    result_df = explanation.local_surrogates(
        df, "id", predict, np.array([0.5, 0.4]), np.array([np.nan, 0.2])
    )
    assert result_df.first().weights == pytest.approx([0.2, 0.12])


def test_local_surrogates_rank_elevation_first_for_neural_network(cells, models):
    result_pdf = cells.local_surrogates(models["neural"]).toPandas()
    assert (
        len(result_pdf) == cells.test.count()
        and (result_pdf.top_feature == "elevation").mean() > 0.9
    )
    assert (
        result_pdf.local_fit.median() > 0.7 and 0.5 < result_pdf.stability.mean() <= 1
    )


def test_permutation_importance_is_independent_of_shuffle_partition_count(spark, table):
    df = table(
        [(n, n % 2, [0.1 + 0.8 * (n % 2)]) for n in range(3000)],
        "id INT, y INT, features ARRAY<DOUBLE>",
    )
    results = []
    for num_partitions in ("2", "16"):
        with session_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            results.append(
                explanation.permutation_importance(
                    df, "id", "y", {"echo": lambda x: x[:, 0]}
                ).first()
            )
    assert (
        results[0].importance == pytest.approx(results[1].importance, abs=1e-12)
        and results[0].importance > 0.9
    )
