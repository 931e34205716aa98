"""Model training and explanation on a labelled table that is split and scaled once."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    desc,
    every,
    expr,
    lit,
    posexplode,
    row_number,
    stddev_pop,
    transform,
    when,
)

from datalathe.functions.columns import array_literal, quoted, require_columns
from datalathe.functions.hashing import in_hash_sample
from datalathe.operators import explanation
from datalathe.operators.classifiers import (
    ClassifierModel,
    as_predictor,
    fit_boosted_trees,
    fit_perceptron,
    get_used_features,
    with_probability,
)
from datalathe.operators.encoding import RangeScaler
from datalathe.operators.evaluation import accuracy, predicted_class
from datalathe.operators.linear import LinearModel, fit_logistic
from datalathe.operators.quantiles import quantiles
from datalathe.runtime import (
    checkpoint,
    create_literal_table,
    map_concurrently,
    repartition_small_scan,
)

# Convergence tolerance for regularised fits, as a relative change in the objective.
RIDGE_TOLERANCE = 1e-6
# Training makes dozens of passes. With fewer rows per task than this, scheduling overhead dominates each pass.
ROWS_PER_TASK = 6000
# Above this many tasks, the task count and rows per task both grow with the square root of the row count.
SMALL_TASKS = 16


@dataclass(frozen=True)
class LabelledTable:
    """A dataset with a unique ``key``, an ``is_test`` flag, a scaled ``features`` array and a 0/1 ``label``.

    If the training set is empty, every model predicts 0.5 and no feature has an effect. Metrics over zero rows are null.
    """

    rows: DataFrame
    key: str
    label: str
    feature_names: Sequence[str]
    scaler: RangeScaler

    @classmethod
    def split_and_scale(
        cls,
        df: DataFrame,
        key: str,
        label: str,
        features: Sequence[str],
        test_fraction: float = 0.2,
        scaler: RangeScaler | None = None,
    ) -> "LabelledTable":
        """Split into training and test sets by key hash and apply ``scaler``, fitted on the training set if omitted."""
        require_columns(df, [key, label, *features])
        feature_array = expr(
            f"array({', '.join(f'double({quoted(name)})' for name in features)})"
        )
        is_test = in_hash_sample(key, test_fraction)
        scaler = scaler or RangeScaler.fit(
            df.filter(~is_test), feature_array, len(features)
        )
        raw_df = repartition_small_scan(df).select(
            key, is_test.alias("is_test"), feature_array.alias("features"), label
        )
        return cls(
            raw_df.withColumn("features", scaler.apply("features")),
            key,
            label,
            list(features),
            scaler,
        )

    def checkpointed(self) -> "LabelledTable":
        """Return a checkpointed copy of the table for reuse across multiple fits.

        Rows are partitioned and sorted by key, so sampling during training is independent of file order, the test
        rows and the session configuration.
        """
        max_partitions = self.training.count() // ROWS_PER_TASK
        num_partitions = max(
            2, min(max_partitions, math.isqrt(SMALL_TASKS * max_partitions))
        )
        return replace(
            self,
            rows=checkpoint(
                self.rows.repartition(num_partitions, self.key).sortWithinPartitions(
                    self.key
                )
            ),
        )

    @property
    def training(self) -> DataFrame:
        """The training set."""
        return self.rows.filter("NOT is_test")

    @property
    def test(self) -> DataFrame:
        """The held-out test set."""
        return self.rows.filter("is_test")

    def fit_transparent(self) -> LinearModel:
        """Fit a logistic regression on the training set, minimising total log loss plus half the squared weight norm."""
        return self._fit_ridge(self.training, self.label)

    def fit_black_boxes(self) -> dict[str, ClassifierModel]:
        """Fit gradient-boosted trees ('boosted') and a multi-layer perceptron ('neural') concurrently."""
        trainers = {"boosted": self.fit_boosted, "neural": self.fit_neural}
        return dict(
            zip(
                trainers,
                map_concurrently(
                    self.rows.sparkSession, lambda fit: fit(), trainers.values()
                ),
            )
        )

    def fit_boosted(self) -> ClassifierModel:
        """Fit gradient-boosted trees on the training set."""
        return fit_boosted_trees(self.training, self.label)

    def fit_neural(self) -> ClassifierModel:
        """Fit a multi-layer perceptron on the training set."""
        return fit_perceptron(self.training, self.label, len(self.feature_names))

    def coefficients(self, model: LinearModel) -> DataFrame:
        """Return the ``coefficient`` of each ``feature`` and the 'intercept'. ``size_rank`` ranks features by magnitude."""
        sorted_terms = sorted(
            zip(self.feature_names, model.coefficients),
            key=lambda term: (-abs(term[1]), term[0]),
        )
        rows = [
            *((*term, rank) for rank, term in enumerate(sorted_terms, 1)),
            ("intercept", model.intercept, None),
        ]
        return create_literal_table(
            self.rows.sparkSession,
            rows,
            "feature STRING, coefficient DOUBLE, size_rank INT",
        )

    def contributions(self, model: LinearModel) -> DataFrame:
        """Return each feature's contribution to the log odds of the predicted ``probability`` for every test row."""
        scored = self.test.select(
            self.key, "features", model.probability().alias("probability")
        )
        coefficient = array_literal(model.coefficients, "double")[col("feature_no")]
        exploded = scored.select(
            self.key,
            "probability",
            posexplode("features").alias("feature_no", "scaled_value"),
        )
        return exploded.select(
            self.key,
            self._feature_name(),
            "scaled_value",
            coefficient.alias("coefficient"),
            (coefficient * col("scaled_value")).alias("contribution"),
            lit(model.intercept).alias("intercept"),
            "probability",
        )

    def test_predictions(self, models: Mapping[str, ClassifierModel]) -> DataFrame:
        """Return the ``probability`` and ``predicted`` class for each ``model`` and test row."""
        scored = (
            with_probability(self.test, model).withColumn("model", lit(name))
            for name, model in models.items()
        )
        columns = [
            "model",
            self.key,
            self.label,
            "probability",
            predicted_class().alias("predicted"),
        ]
        return reduce(DataFrame.union, scored).select(*columns)

    def permutation_importance(
        self, models: Mapping[str, ClassifierModel]
    ) -> DataFrame:
        """Rank each model's features by the increase in test log loss when the feature is permuted."""
        losses = explanation.permutation_importance(
            self.test, self.key, self.label, _predictors(models)
        )
        pairs = product(models, range(len(self.feature_names)))
        pairs_df = create_literal_table(
            self.rows.sparkSession, pairs, "model STRING, feature_no INT"
        )
        losses = pairs_df.join(broadcast(losses), pairs_df.columns, "left")
        importances = losses.select(
            "model", self._feature_name(), "base_loss", "shuffled_loss", "importance"
        )
        rank_window = Window.partitionBy("model").orderBy(desc("importance"), "feature")
        return importances.withColumn("importance_rank", row_number().over(rank_window))

    def partial_dependence(
        self,
        models: Mapping[str, ClassifierModel],
        features: Sequence[str],
        steps: int = 20,
    ) -> DataFrame:
        """Return each model's mean test probability as each feature varies from its 5th to 95th training percentile.

        ``grid_value`` is in the feature's original, unscaled units.
        """
        feature_indices = [self.feature_names.index(name) for name in features]
        values = self.training.select(posexplode("features")).filter(
            col("pos").isin(feature_indices)
        )
        overrides, grid = [], []
        for index, _, low, high in sorted(
            quantiles(values, "col", {"low": 0.05, "high": 0.95}, ["pos"]).collect()
        ):
            for step, value in enumerate(np.linspace(low, high, steps).tolist()):
                unscaled_value = (
                    self.scaler.minimums[index] + value * self.scaler.ranges[index]
                )
                grid.append(
                    (len(overrides), self.feature_names[index], step, unscaled_value)
                )
                overrides.append((index, value))
        grid = grid or [
            (None, name, step, None) for name, step in product(features, range(steps))
        ]
        schema = "model STRING, setting_no INT, feature STRING, grid_no INT, grid_value DOUBLE"
        grid_df = create_literal_table(
            self.rows.sparkSession,
            [(model, *point) for model in models for point in grid],
            schema,
        )
        test_df = self.test if overrides else self.test.limit(0)
        means = explanation.partial_dependence(test_df, overrides, _predictors(models))
        return grid_df.join(broadcast(means), ["model", "setting_no"], "left").drop(
            "setting_no"
        )

    def global_surrogates(self, models: Mapping[str, ClassifierModel]) -> DataFrame:
        """Fit a logistic regression surrogate for each model and return its coefficients and test set ``fidelity``."""

        def fit_surrogate(name: str) -> list[tuple]:
            predictions = with_probability(self.rows, models[name]).withColumn(
                "answer", predicted_class()
            )
            surrogate = self._fit_ridge(
                checkpoint(predictions.filter("NOT is_test")), "answer"
            )
            agreement = accuracy("answer", predicted_class(surrogate.probability()))
            (fidelity,) = predictions.filter("is_test").agg(agreement).first()
            terms = [
                *zip(self.feature_names, surrogate.coefficients),
                ("intercept", surrogate.intercept),
            ]
            return [(name, *term, fidelity) for term in terms]

        spark = self.rows.sparkSession
        rows = [
            row
            for terms in map_concurrently(spark, fit_surrogate, models)
            for row in terms
        ]
        return create_literal_table(
            spark,
            rows,
            "model STRING, feature STRING, coefficient DOUBLE, fidelity DOUBLE",
        )

    def shapley_values(self, model: ClassifierModel) -> DataFrame:
        """Compute Shapley values for each test row's probability, using a background sample from the training set."""
        predict = as_predictor(model)
        background = np.zeros((1, len(self.feature_names)))
        if not self.training.isEmpty():
            background = explanation.sample_background(self.training, self.key, predict)
        return explanation.shapley_values(
            self.test, self.key, predict, background, get_used_features(predict)
        )

    def local_surrogates(self, model: ClassifierModel) -> DataFrame:
        """Return a local linear explanation for each test row, with its top feature and stability across repeated runs."""
        exploded = self.training.select(posexplode("features"))
        moments = exploded.groupBy("pos").agg(
            stddev_pop("col"), when(every(col("col").isin(0, 1)), avg("col"))
        )
        default_moments = [
            (index, 0.0, None) for index in range(len(self.feature_names))
        ]
        _, stddevs, positive_rates = np.array(
            sorted(moments.collect()) or default_moments, dtype=float
        ).T
        explained = explanation.local_surrogates(
            self.test, self.key, as_predictor(model), stddevs, positive_rates
        )
        magnitudes = transform("weights", lambda weight: F.abs(weight))
        top_features = explained.withColumn(
            "feature_no",
            (array_position(magnitudes, array_max(magnitudes)) - 1).cast("int"),
        )
        return top_features.select(
            *explained.columns, self._feature_name().alias("top_feature")
        )

    def _feature_name(self) -> Column:
        return array_literal(self.feature_names, "string")[col("feature_no")].alias(
            "feature"
        )

    def _fit_ridge(self, training_df: DataFrame, label: str) -> LinearModel:
        if not (row_count := training_df.count()):
            return LinearModel([0.0] * len(self.feature_names), 0.0)
        return fit_logistic(
            training_df, label, ridge=1 / row_count, tolerance=RIDGE_TOLERANCE
        )


def _predictors(models: Mapping[str, ClassifierModel]) -> dict:
    return {name: as_predictor(model) for name, model in models.items()}
