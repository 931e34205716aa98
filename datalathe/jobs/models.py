"""Jobs that train and explain classifiers. Input columns are an id, numeric features and a 0/1 label, in that order."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.ml.classification import (
    GBTClassificationModel,
    MultilayerPerceptronClassificationModel,
)
from pyspark.sql import SparkSession

from datalathe.jobs.output import Output, Report, collect_rows
from datalathe.operators.encoding import RangeScaler
from datalathe.operators.ensembles import BaggedEnsemble, fit_ensemble
from datalathe.operators.evaluation import classification_metrics, epoch_metrics
from datalathe.operators.tabular import LabelledTable
from datalathe.plans.forest_cover import ensemble_predictions, split_labelled_cells
from datalathe.runtime import create_literal_table
from datalathe.sources.json_files import read_json_value
from datalathe.sources.tables import read_numeric_records, read_records

MODEL_TYPES = {
    "boosted": GBTClassificationModel,
    "neural": MultilayerPerceptronClassificationModel,
}
TRAINING_LOG_SCHEMA = (
    "run_name STRING, epoch INT, phase STRING, batch INT, loss DOUBLE, correct BOOLEAN"
)


def train_models(spark: SparkSession, out: Output, *, table: str) -> Report:
    """Split and scale a CSV table, fit and explain a logistic model, and save boosted trees and a neural network."""
    dataset = split_labelled_cells(read_numeric_records(spark, table)).checkpointed()
    ranges = zip(
        dataset.feature_names, dataset.scaler.minimums, dataset.scaler.maximums
    )
    out.table(
        "feature_ranges",
        create_literal_table(
            spark, ranges, "feature STRING, minimum DOUBLE, maximum DOUBLE"
        ),
    )
    logistic_model = dataset.fit_transparent()
    out.table("coefficients", dataset.coefficients(logistic_model))
    out.table("contributions", dataset.contributions(logistic_model))
    black_box_models = dataset.fit_black_boxes()
    out.json(
        "models/inputs",
        {"features": dataset.feature_names, "ranges": asdict(dataset.scaler)},
    )
    for name, model in black_box_models.items():
        model.save(out.path(f"models/{name}"))
    predictions_df = out.table(
        "predictions", dataset.test_predictions(black_box_models)
    )
    return {
        "test_quality": collect_rows(
            classification_metrics(predictions_df, dataset.label, ["model"]).orderBy(
                "model"
            )
        )
    }


def explain_models(
    spark: SparkSession,
    out: Output,
    *,
    table: str,
    models: str,
    curves: Sequence[str] = (),
) -> Report:
    """Explain the models that train-models saved, globally and for every test row of a table with their features.

    ``curves`` names the features whose partial dependence is drawn; the default is the first ten.
    """
    dataset = _load_with_training_scaler(spark, table, models).checkpointed()
    black_box_models = {
        name: model_type.load(f"{models}/{name}")
        for name, model_type in MODEL_TYPES.items()
    }
    importance_df = out.table(
        "importance", dataset.permutation_importance(black_box_models)
    )
    out.table(
        "partial_dependence",
        dataset.partial_dependence(
            black_box_models, curves or dataset.feature_names[:10]
        ),
    )
    out.table("global_surrogates", dataset.global_surrogates(black_box_models))
    out.table("shapley_values", dataset.shapley_values(black_box_models["boosted"]))
    out.table("local_surrogates", dataset.local_surrogates(black_box_models["neural"]))
    top_features_df = importance_df.filter("importance_rank <= 5").orderBy(
        "model", "importance_rank"
    )
    return {
        "most_important": collect_rows(
            top_features_df.select("model", "feature", "importance")
        )
    }


def train_ensemble(
    spark: SparkSession, out: Output, *, table: str, folds: int = 3, bags: int = 5
) -> Report:
    """Tune, bag and stack three types of classifier, save them as one model, and report each trial's loss."""
    dataset = split_labelled_cells(read_numeric_records(spark, table)).checkpointed()
    model, trials, out_of_bag_df = fit_ensemble(
        dataset.training, dataset.key, dataset.label, folds=folds, bags=bags
    )
    out.json(
        "models/inputs",
        {"features": dataset.feature_names, "ranges": asdict(dataset.scaler)},
    )
    model.save(spark, out.path("models"))
    out.table("out_of_bag", out_of_bag_df)
    predictions_df = out.table("predictions", ensemble_predictions(dataset, model))
    metrics_df = classification_metrics(
        predictions_df, dataset.label, ["model", "test_recall", "test_f1"]
    ).orderBy("model")
    return {
        "trials": [trial._asdict() for trial in trials],
        "test_quality": collect_rows(metrics_df),
    }


def apply_ensemble(
    spark: SparkSession, out: Output, *, table: str, models: str
) -> Report:
    """Score every row of a table, whose labels may be null, with the model that train-ensemble saved."""
    features_df = _load_with_training_scaler(spark, table, models).rows.drop("is_test")
    return {
        "predictions": out.table(
            "predictions", BaggedEnsemble.load(spark, models).score(features_df)
        ).count()
    }


def summarise_runs(spark: SparkSession, out: Output, *, log: str) -> Report:
    """Summarise a training log (run_name, epoch, phase, batch, loss, correct), and report each run's best epoch."""
    epochs_df = out.table(
        "epochs", epoch_metrics(read_records(spark, log, TRAINING_LOG_SCHEMA))
    )
    best_epochs_df = epochs_df.filter("is_best").select("run_name", "epoch", "accuracy")
    return {"best_epochs": collect_rows(best_epochs_df.orderBy("run_name"))}


def _load_with_training_scaler(
    spark: SparkSession, table: str, models: str
) -> LabelledTable:
    df = read_numeric_records(spark, table)
    metadata = read_json_value(spark, f"{models}/inputs.json")
    if df.columns[1:-1] != metadata["features"]:
        raise ValueError(
            f"the models take the features {metadata['features']}, but the table has {df.columns[1:-1]}"
        )
    return split_labelled_cells(df, RangeScaler(**metadata["ranges"]))
