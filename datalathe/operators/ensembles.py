"""Hyperparameter tuning, bagging and stacking of heterogeneous binary classifiers (Breiman 1996; Wolpert 1992).

Each base learner uses the hyperparameters with the lowest cross-validated log loss and averages models fitted on
bootstrap samples. Each row is repeated a Poisson(1) number of times per sample (Oza and Russell 2001), based on a hash
of its key. Sampling therefore needs no shuffle, and a row's out-of-bag models can be determined from the row alone.
The meta-learner is trained only on these held-out probabilities.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import accumulate, product
from typing import Any, NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    NaiveBayes,
)
from pyspark.ml.feature import Binarizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    arrays_zip,
    avg,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    try_divide,
)

from datalathe.functions.hashing import random_bucket, random_uniform
from datalathe.functions.numeric import log_loss
from datalathe.operators.linear import LinearModel, fit_logistic
from datalathe.runtime import cached, checkpoint, map_concurrently
from datalathe.sources.json_files import read_json_value, write_json_value

ENSEMBLE = "ensemble"
# Training data that is missing a class yields a constant probability instead of a fitted model.
Model = PipelineModel | float
# Poisson(1) CDF, truncated where it becomes indistinguishable from 1 in double precision.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(18)))


@dataclass(frozen=True)
class BaseLearner:
    """A classifier and its parameter grid: ``build`` creates a Spark ML estimator of ``label`` per setting."""

    name: str
    build: Callable[..., Estimator]
    settings: Sequence[Mapping[str, Any]]


def _build_logistic_regression(ridge: float) -> Estimator:
    return LogisticRegression(regParam=ridge, maxIter=25, tol=1e-4)


def _build_decision_tree(depth: int) -> Estimator:
    return DecisionTreeClassifier(maxDepth=depth, minInstancesPerNode=20, seed=0)


def _build_naive_bayes(threshold: float) -> Estimator:
    binarizer = Binarizer(threshold=threshold, inputCol="features", outputCol="_flags")
    return Pipeline(
        stages=[binarizer, NaiveBayes(modelType="bernoulli", featuresCol="_flags")]
    )


# These defaults assume features are scaled to [0, 1].
DEFAULT_BASE_LEARNERS = (
    BaseLearner(
        "logistic",
        _build_logistic_regression,
        [{"ridge": ridge} for ridge in (0.001, 0.03, 1.0)],
    ),
    BaseLearner(
        "tree", _build_decision_tree, [{"depth": depth} for depth in (3, 5, 8)]
    ),
    BaseLearner(
        "naive_bayes",
        _build_naive_bayes,
        [{"threshold": threshold} for threshold in (0.35, 0.5, 0.65)],
    ),
)


@dataclass(frozen=True)
class BaggedEnsemble:
    """Bagged models per base learner and a logistic ``combiner`` of their mean probabilities, in ``bags`` order."""

    bags: dict[str, list[Model]]
    combiner: LinearModel

    def score(self, df: DataFrame) -> DataFrame:
        """Return a ``probability`` per row and ``model`` (each base learner and 'ensemble'), dropping ``features``."""
        other_cols = df.drop("features").columns
        scored = _with_model_probabilities(
            df.withColumn("features", array_to_vector("features")), self.bags
        )
        means = (sum(_votes(name, bag)) / len(bag) for name, bag in self.bags.items())
        stacked = scored.select(*other_cols, array(*means).alias("features"))
        probabilities = array_append("features", self.combiner.probability()).alias(
            "probability"
        )
        names = lit([*self.bags, ENSEMBLE]).alias("model")
        return stacked.select(*other_cols, inline(arrays_zip(names, probabilities)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save all base models and the meta-learner to a new directory."""
        constants = {
            name: [m if isinstance(m, float) else None for m in bag]
            for name, bag in self.bags.items()
        }
        write_json_value(
            spark,
            {"constants": constants, "combiner": asdict(self.combiner)},
            f"{path}/ensemble.json",
        )
        for name, bag in self.bags.items():
            fitted = [
                (m, f"{path}/{name}/{i}")
                for i, m in enumerate(bag)
                if not isinstance(m, float)
            ]
            map_concurrently(spark, lambda item: item[0].save(item[1]), fitted)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BaggedEnsemble":
        """Load an ensemble written by :meth:`save`."""
        metadata = read_json_value(spark, f"{path}/ensemble.json")
        bags = {
            name: [
                PipelineModel.load(f"{path}/{name}/{i}") if m is None else m
                for i, m in enumerate(bag)
            ]
            for name, bag in metadata["constants"].items()
        }
        return cls(bags, LinearModel(**metadata["combiner"]))


class Trial(NamedTuple):
    """A base learner's hyperparameter setting and its cross-validated log loss (None if the training set is empty)."""

    member: str
    setting: Mapping[str, Any]
    log_loss: float | None
    chosen: bool


class EnsembleFit(NamedTuple):
    """The fitted ``model``, all tuning trials, and the out-of-bag probabilities used to train the meta-learner."""

    model: BaggedEnsemble
    trials: list[Trial]
    out_of_bag: DataFrame


def bootstrap_count(key: str, learner_name: str, bag: int, seed: int = 0) -> Column:
    """Return the number of times a row appears in a bootstrap sample: a Poisson(1) draw derived from its key."""
    draw = random_uniform(key, lit(learner_name), lit(bag), seed=seed)
    return sum((draw >= cutoff).cast("int") for cutoff in _POISSON_CDF)


def fit_ensemble(
    train_df: DataFrame,
    key: str,
    label: str,
    learners: Sequence[BaseLearner] = DEFAULT_BASE_LEARNERS,
    folds: int = 3,
    bags: int = 5,
    seed: int = 0,
) -> EnsembleFit:
    """Tune, bag and stack ``learners`` on rows with a unique ``key``, a ``features`` array and a 0/1 ``label``.

    If a row appears in all of a learner's bootstrap samples, its out-of-fold probability replaces the out-of-bag one.
    Tuning ties go to the first setting. If the training set is empty, every probability is 0.5.
    """
    if (
        folds < 2
        or bags < 1
        or len({*(learner.name for learner in learners), ENSEMBLE}) <= len(learners)
    ):
        raise ValueError(
            f"need two folds, one bag, and members with different names other than {ENSEMBLE!r}"
        )
    fold = random_bucket(key, buckets=folds, seed=seed).alias("fold")
    columns = col(key).alias("key"), col(label).cast("double").alias("label"), fold
    # Cache the data: dozens of fits each scan it several times, and many of those scans need only the label.
    with cached(
        checkpoint(
            train_df.select(*columns, array_to_vector("features").alias("features"))
        )
    ) as df:
        fit = _tune_bag_and_stack(df, learners, folds, bags, seed)
    return fit._replace(out_of_bag=fit.out_of_bag.toDF(key, label, "probabilities"))


def _tune_bag_and_stack(
    df: DataFrame, learners: Sequence[BaseLearner], folds: int, bags: int, seed: int
) -> EnsembleFit:
    spark = df.sparkSession
    names = [learner.name for learner in learners]
    oof_df = _out_of_fold_predictions(df, learners, folds)
    losses = [
        array(*(avg(log_loss("label", p)) for p in _votes(base.name, base.settings)))
        for base in learners
    ]
    losses = dict(zip(names, oof_df.agg(*losses).first()))
    best_index = {
        name: min(range(len(cv_losses)), key=lambda i: cv_losses[i] or 0)
        for name, cv_losses in losses.items()
    }
    trials = [
        Trial(
            learner.name, params, losses[learner.name][i], i == best_index[learner.name]
        )
        for learner in learners
        for i, params in enumerate(learner.settings)
    ]

    def fit_bag(task: tuple[BaseLearner, int]) -> Model:
        learner, bag = task
        copies = explode(
            array_repeat(lit(0), bootstrap_count("key", learner.name, bag, seed))
        )
        return _fit(
            learner.build(**learner.settings[best_index[learner.name]]),
            df.withColumn("copy", copies),
        )

    fitted = iter(map_concurrently(spark, fit_bag, product(learners, range(bags))))
    models = {name: [next(fitted) for _ in range(bags)] for name in names}

    def predict_oob(learner: BaseLearner) -> Column:
        oob_flags = [
            (bootstrap_count("key", learner.name, bag, seed) == 0).cast("int")
            for bag in range(bags)
        ]
        total = sum(
            p * is_oob for p, is_oob in zip(_votes(learner.name, oob_flags), oob_flags)
        )
        return coalesce(
            try_divide(total, sum(oob_flags)),
            col("validated")[learner.name][best_index[learner.name]],
        )

    scored = _with_model_probabilities(
        oof_df.withColumnRenamed("_votes", "validated"), models
    )
    stacked = checkpoint(
        scored.select(
            "key", "label", array(*map(predict_oob, learners)).alias("features")
        )
    )
    meta_learner = LinearModel([0.0] * len(learners), 0.0)
    if row_count := stacked.count():
        meta_learner = fit_logistic(
            stacked, "label", ridge=1 / row_count, tolerance=1e-6
        )
    return EnsembleFit(BaggedEnsemble(models, meta_learner), trials, stacked)


def _out_of_fold_predictions(
    df: DataFrame, learners: Sequence[BaseLearner], folds: int
) -> DataFrame:
    """Add probabilities for every learner and hyperparameter setting, using models trained on the other folds."""
    tasks = [
        (fold, base.build(**params))
        for fold in range(folds)
        for base in learners
        for params in base.settings
    ]
    fits = map_concurrently(
        df.sparkSession,
        lambda task: _fit(task[1], df.filter(f"fold != {task[0]}")),
        tasks,
    )
    fitted, held_out = iter(fits), []
    for fold in range(folds):
        models = {
            learner.name: [next(fitted) for _ in learner.settings]
            for learner in learners
        }
        held_out.append(
            _with_model_probabilities(df.filter(col("fold") == fold), models)
        )
    return checkpoint(reduce(DataFrame.union, held_out))


def _fit(estimator: Estimator, df: DataFrame) -> Model:
    (positive_rate,) = df.agg(avg("label")).first()
    if positive_rate in (None, 0, 1):
        return 0.5 if positive_rate is None else positive_rate
    return Pipeline(stages=[estimator]).fit(df.select("features", "label"))


def _with_model_probabilities(
    df: DataFrame, models: Mapping[str, Sequence[Model]]
) -> DataFrame:
    """Add a ``_votes`` struct with each model's positive-class probability, grouped by learner, in a single scan."""
    columns = df.columns
    votes = {name: [] for name in models}
    for i, (name, model) in enumerate(
        (name, model) for name, group in models.items() for model in group
    ):
        if not isinstance(model, float):
            probability = vector_to_array("probability")[1].alias(f"_vote_{i}")
            df = model.transform(df).select(*df.columns, probability)
        votes[name].append(
            lit(model) if isinstance(model, float) else col(f"_vote_{i}")
        )
    return df.select(
        *columns,
        struct(*(array(*cols).alias(name) for name, cols in votes.items())).alias(
            "_votes"
        ),
    )


def _votes(name: str, models: Sequence) -> list[Column]:
    return [col("_votes")[name][i] for i in range(len(models))]
