"""Forest cover classification and model explainability queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from datalathe.operators.encoding import RangeScaler
from datalathe.operators.ensembles import BaggedEnsemble, fit_ensemble
from datalathe.operators.evaluation import predicted_class, recall_and_f1
from datalathe.operators.tabular import LabelledTable
from datalathe.runtime import checkpoint
from datalathe.sources.tables import COVER_MEASURES, load_table


def split_labelled_cells(
    cells: DataFrame, scaler: RangeScaler | None = None
) -> LabelledTable:
    """Create a scaled 80/20 train/test split. Columns must be ordered as key, features, label."""
    key, *features, label = cells.columns
    return LabelledTable.split_and_scale(cells, key, label, features, scaler=scaler)


def ensemble_predictions(dataset: LabelledTable, ensemble: BaggedEnsemble) -> DataFrame:
    """Score the test set with the ensemble and each base model, adding per-model recall and F1."""
    scored = ensemble.score(dataset.test).select(
        "model", dataset.key, dataset.label, "probability"
    )
    scored = checkpoint(scored.withColumn("predicted", predicted_class()))
    metrics = recall_and_f1(scored, dataset.label, "predicted", ["model"]).toDF(
        "model", "test_recall", "test_f1"
    )
    return scored.join(broadcast(metrics), "model")


def cover_split_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split, with feature scaling fitted on the training set only."""
    return split_labelled_cells(load_table(spark, data_dir, "forest_cover")).rows


def cover_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of an interpretable logistic regression, ranked by magnitude."""
    dataset = _cells(spark, data_dir)
    return dataset.coefficients(dataset.fit_transparent())


def cover_prediction_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions for each test prediction of the logistic regression."""
    dataset = _cells(spark, data_dir)
    return dataset.contributions(dataset.fit_transparent())


def cover_black_box_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the same test set with boosted trees and a neural network."""
    dataset = _cells(spark, data_dir)
    return dataset.test_predictions(dataset.fit_black_boxes())


def cover_bagged_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with tuned, bagged logistic, tree and naive Bayes models and their stacked ensemble."""
    dataset = _cells(spark, data_dir)
    return ensemble_predictions(
        dataset, fit_ensemble(dataset.training, dataset.key, dataset.label).model
    )


def cover_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by permutation importance for each black-box model."""
    dataset = _cells(spark, data_dir)
    return dataset.permutation_importance(dataset.fit_black_boxes())


def cover_partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each black-box model's partial dependence on each of the ten numeric features."""
    dataset = _cells(spark, data_dir)
    return dataset.partial_dependence(dataset.fit_black_boxes(), COVER_MEASURES)


def cover_global_surrogate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a global logistic regression surrogate for each black-box model and report its fidelity."""
    dataset = _cells(spark, data_dir)
    return dataset.global_surrogates(dataset.fit_black_boxes())


def cover_shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature Shapley values for each test prediction of the boosted trees."""
    dataset = _cells(spark, data_dir)
    return dataset.shapley_values(dataset.fit_boosted())


def cover_local_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a local linear surrogate for each test prediction of the neural network and report its stability."""
    dataset = _cells(spark, data_dir)
    return dataset.local_surrogates(dataset.fit_neural())


def _cells(spark: SparkSession, data_dir: str) -> LabelledTable:
    return split_labelled_cells(
        load_table(spark, data_dir, "forest_cover")
    ).checkpointed()
