"""Feature selection and cross-validation of a random forest."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    posexplode,
)

from datalathe.functions.columns import quoted
from datalathe.functions.hashing import random_sort_key
from datalathe.operators.correlation import pearson
from datalathe.operators.evaluation import roc_auc
from datalathe.operators.ordering import with_position
from datalathe.runtime import checkpoint, map_concurrently


class CrossValidation(NamedTuple):
    """Out-of-fold predictions (``fold``, ``probability``, ``feature_names``), per-fold feature scores and mean AUC."""

    predictions: DataFrame
    selected: list[dict[str, float]]
    mean_auc: float | None


class _ForestModel(RandomForestClassificationModel):
    # Override the cached property, which PySpark evaluates whenever it lists params, at 20 JVM calls per tree.
    trees = property(RandomForestClassificationModel.trees.func)


class _Forest(RandomForestClassifier):
    def _create_model(self, java_model) -> _ForestModel:
        return _ForestModel(java_model)


def with_folds(df: DataFrame, key: str, num_folds: int, seed: int = 0) -> DataFrame:
    """Assign each row a random ``fold`` based on its unique ``key``. Fold sizes differ by at most one."""
    numbered = with_position(df, [random_sort_key(key, seed=seed), key])
    return numbered.withColumn("fold", (col("position") % num_folds).cast("int")).drop(
        "position", "row_total"
    )


def cross_validate_forest(
    df: DataFrame,
    key: str,
    label: str,
    candidates: Sequence[str],
    num_features: int = 10,
    trees: int = 400,
    num_folds: int = 3,
    seed: int = 0,
) -> CrossValidation:
    """Run k-fold cross-validation of a random forest on a 0/1 label. Null feature values are filled with 0.

    Features are selected per fold from its training rows only, so that data leakage can't inflate the score.
    """
    values_sql = ", ".join(f"nvl(double({quoted(name)}), 0)" for name in candidates)
    dataset = with_folds(
        df.selectExpr(key, label, f"array({values_sql}) AS values"),
        key,
        num_folds,
        seed,
    )
    selected = _select_features_per_fold(
        dataset, label, candidates, num_features, num_folds
    )

    def predict(fold: int) -> DataFrame:
        feature_names = list(selected[fold])
        features = expr(
            f"array({', '.join(f'values[{candidates.index(name)}]' for name in feature_names)})"
        )
        prepared = dataset.select(
            key, label, "fold", array_to_vector(features).alias("features")
        )
        train_df = prepared.filter(col("fold") != fold)
        test_df = prepared.filter(col("fold") == fold)
        probability = lit(0.5)
        if not train_df.isEmpty():
            test_df = (
                _Forest(labelCol=label, numTrees=trees, seed=seed)
                .fit(train_df)
                .transform(test_df)
            )
            # A forest trained only on label 0 has a single class, so there is no probability at index 1.
            probability = coalesce(get(vector_to_array("probability"), 1), lit(0.0))
        scored = test_df.select(key, label, "fold", probability.alias("probability"))
        return scored.withColumn("feature_names", lit(feature_names))

    predictions = checkpoint(
        reduce(
            DataFrame.union,
            map_concurrently(dataset.sparkSession, predict, range(num_folds)),
        )
    )
    fold_aucs = [
        row.auc
        for row in roc_auc(predictions, label, "probability", ["fold"]).collect()
    ]
    has_all_aucs = len(fold_aucs) == num_folds and None not in fold_aucs
    return CrossValidation(
        predictions,
        selected,
        sum(sorted(fold_aucs)) / num_folds if has_all_aucs else None,
    )


def _select_features_per_fold(
    df: DataFrame, label: str, names: Sequence[str], top_k: int, num_folds: int
) -> list[dict[str, float]]:
    """For each held-out fold, select the ``top_k`` features by absolute correlation with the label in the other folds.

    A signed log transform is applied first, so that a single extreme outlier can't dominate the correlation.
    """
    train_df = df.withColumn(
        "held_out", explode(array_remove(lit(list(range(num_folds))), col("fold")))
    )
    exploded = train_df.select("held_out", label, posexplode("values"))
    log_scaled = exploded.withColumn("col", expr("signum(col) * log1p(abs(col))"))
    scores_by_fold = [dict.fromkeys(names, 0.0) for _ in range(num_folds)]
    for fold, feature_index, correlation in (
        log_scaled.groupBy("held_out", "pos").agg(pearson("col", label)).collect()
    ):
        scores_by_fold[fold][names[feature_index]] = round(abs(correlation or 0.0), 9)
    return [
        dict(sorted(scores.items(), key=lambda item: -item[1])[:top_k])
        for scores in scores_by_fold
    ]
