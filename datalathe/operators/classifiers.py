"""Black-box binary classifiers that are trained with Spark ML and can be exported as NumPy functions.

The explainers score thousands of perturbations of every row. Scoring them in NumPy within the task avoids
materializing and shuffling the perturbations as Spark rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from datalathe.operators.linear import prepare_training_data
from datalathe.runtime import scratch_path

# Maps a feature matrix with one row per example to each example's probability of label 1.
Predictor = Callable[[np.ndarray], np.ndarray]
# None represents a model fitted on an empty training set; it predicts 0.5 for every example.
ClassifierModel = (
    GBTClassificationModel | MultilayerPerceptronClassificationModel | None
)
# A leaf value, or a (feature, threshold, left, right) split where values <= threshold go left.
Tree = float | tuple[int, float, "Tree", "Tree"]


def fit_boosted_trees(
    train_df: DataFrame,
    label_col: str,
    num_trees: int = 12,
    max_depth: int = 4,
    seed: int = 0,
) -> ClassifierModel:
    """Fit gradient-boosted trees on the array column ``features``."""
    estimator = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.25,
        minInstancesPerNode=10,
        seed=seed,
    )
    return (
        None
        if train_df.isEmpty()
        else estimator.setCheckpointInterval(25).fit(
            prepare_training_data(train_df, label_col)
        )
    )


def fit_perceptron(
    train_df: DataFrame,
    label_col: str,
    num_features: int,
    hidden_sizes: Sequence[int] = (16,),
    max_iter: int = 50,
    seed: int = 0,
) -> ClassifierModel:
    """Fit a multilayer perceptron on the array column ``features``, which has length ``num_features``."""
    estimator = MultilayerPerceptronClassifier(
        layers=[num_features, *hidden_sizes, 2], maxIter=max_iter, seed=seed
    )
    return (
        None
        if train_df.isEmpty()
        else estimator.fit(prepare_training_data(train_df, label_col))
    )


def with_probability(rows: DataFrame, model: ClassifierModel) -> DataFrame:
    """Add a ``probability`` column with the predicted probability of label 1."""
    if model is None:
        return rows.withColumn("probability", lit(0.5))
    scored_df = model.transform(
        rows.withColumn("_vector", array_to_vector("features")),
        {model.featuresCol: "_vector"},
    )
    return scored_df.select(
        *rows.columns, vector_to_array("probability")[1].alias("probability")
    )


def read_trees(
    spark: SparkSession, model: GBTClassificationModel | RandomForestClassificationModel
) -> list[Tree]:
    """Extract an ensemble's trees from its saved node table. Random forest leaves hold the fraction of label 1."""
    model_path = scratch_path(spark, "trees")
    model.save(model_path)
    nodes = {
        (tree_id, node.id): node
        for tree_id, node in spark.read.parquet(f"{model_path}/data").collect()
    }

    def build_subtree(tree_id: int, node_id: int) -> Tree:
        node = nodes[tree_id, node_id]
        if node.leftChild >= 0:
            children = build_subtree(tree_id, node.leftChild), build_subtree(
                tree_id, node.rightChild
            )
            return (
                node.split.featureIndex,
                node.split.leftCategoriesOrThreshold[0],
                *children,
            )
        if isinstance(model, GBTClassificationModel):
            return node.prediction
        return node.impurityStats[1] / sum(node.impurityStats)

    return [build_subtree(tree_id, 0) for tree_id in range(len(model.treeWeights))]


def as_predictor(model: ClassifierModel) -> Predictor:
    """Convert the model to a NumPy function that executors can call on a feature matrix."""
    if model is None:
        return _BoostedTrees([])
    if isinstance(model, GBTClassificationModel):
        return _BoostedTrees(
            list(zip(model.treeWeights, read_trees(SparkSession.active(), model)))
        )
    weights, layers = model.weights.toArray(), []
    for num_inputs, num_outputs in pairwise(model.getLayers()):
        matrix, bias, weights = np.split(
            weights, [num_inputs * num_outputs, (num_inputs + 1) * num_outputs]
        )
        layers.append((matrix.reshape(num_inputs, num_outputs), bias))
    return _Perceptron(layers)


def get_used_features(predictor: Predictor) -> np.ndarray | None:
    """Return the indices of the features that boosted trees split on, or None for any other predictor."""

    def get_split_features(tree: Tree) -> set[int]:
        return (
            set()
            if isinstance(tree, float)
            else {tree[0]} | get_split_features(tree[2]) | get_split_features(tree[3])
        )

    if not isinstance(predictor, _BoostedTrees):
        return None
    return np.array(
        sorted(set().union(*(get_split_features(tree) for _, tree in predictor.trees))),
        dtype=int,
    )


@dataclass(frozen=True)
class _BoostedTrees:
    trees: list[tuple[float, Tree]]

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(rows.T)

        def evaluate_tree(tree: Tree) -> np.ndarray | float:
            if isinstance(tree, float):
                return tree
            feature, threshold, left, right = tree
            return np.where(
                columns[feature] <= threshold, evaluate_tree(left), evaluate_tree(right)
            )

        return _sigmoid(
            2
            * sum(
                (weight * evaluate_tree(tree) for weight, tree in self.trees),
                np.zeros(len(rows)),
            )
        )


@dataclass(frozen=True)
class _Perceptron:
    layers: list[tuple[np.ndarray, np.ndarray]]

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        *hidden_layers, (output_weights, output_bias) = self.layers
        for matrix, bias in hidden_layers:
            rows = _sigmoid(rows @ matrix + bias)
        return _sigmoid(
            rows @ (output_weights[:, 1] - output_weights[:, 0])
            + output_bias[1]
            - output_bias[0]
        )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(margin, -700)))
