"""Model-agnostic explanations of a binary classifier, computed over entire tables.

``rows`` has a unique key column and a ``features`` array. Each method calls a NumPy predictor on perturbed copies of
each batch of rows. Predictions are reduced to partial sums before any shuffle.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, posexplode

from datalathe.functions.hashing import random_sort_key
from datalathe.functions.numeric import PROBABILITY_CLIP
from datalathe.functions.vectors import from_matrix, row_blocks, to_matrix
from datalathe.operators.classifiers import Predictor
from datalathe.operators.ordering import uniform_sample

BACKGROUND_CANDIDATES = 4096
# LIME kernel width, in standard deviations per feature (Ribeiro, Singh and Guestrin 2016).
KERNEL_WIDTH = 0.75
COMPARED_FEATURES = 5
# Ratio of rows per permutation cycle to the number of cycles (one per partition), so both grow with the table.
CYCLE_ROWS_PER_CYCLE = 90


def permutation_importance(
    rows: DataFrame,
    key: str,
    label: str,
    predictors: Mapping[str, Predictor],
    seed: int = 0,
) -> DataFrame:
    """Compute the mean log loss before and after permutation, and its increase, per ``model`` and ``feature_no``.

    This is a true permutation of all rows: they are randomly partitioned and ordered, then feature values are shifted
    cyclically by one row within each partition. The permutation depends only on the keys and the seed.
    """

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, previous_features in _with_previous_features(batches):
            features, is_positive = (
                to_matrix(batch["features"]),
                batch[label].to_numpy() == 1,
            )
            for model, predict in predictors.items():
                predictions = _with_column_replaced(
                    predict, features, enumerate(previous_features.T)
                )
                permuted = np.array(
                    [
                        _summed_log_loss(is_positive, probabilities)
                        for probabilities in predictions
                    ]
                )
                base = _summed_log_loss(
                    is_positive, predict(np.asfortranarray(features))
                )
                yield pa.record_batch(
                    {
                        "model": [model],
                        "n": [len(batch)],
                        "base": [base],
                        "extra": [permuted - base],
                    }
                )

    n_partitions = max(1, math.isqrt(rows.count() // CYCLE_ROWS_PER_CYCLE))
    sort_key = random_sort_key(key, seed=seed)
    partitioned_df = rows.repartitionById(
        n_partitions, pmod(sort_key, lit(n_partitions)).cast("int")
    )
    sorted_df = partitioned_df.sortWithinPartitions(sort_key, key).select(
        label, "features"
    )
    partial_sums = sorted_df.mapInArrow(
        sum_losses, "model STRING, n BIGINT, base DOUBLE, extra ARRAY<DOUBLE>"
    )
    return (
        partial_sums.select(
            "model", "n", "base", posexplode("extra").alias("feature_no", "extra")
        )
        .groupBy("model", "feature_no")
        .agg(
            expr("sum(base) / sum(n) AS base_loss"),
            expr("sum(extra) / sum(n) AS importance"),
        )
        .selectExpr(
            "model",
            "feature_no",
            "base_loss",
            "base_loss + importance AS shuffled_loss",
            "importance",
        )
    )


def partial_dependence(
    rows: DataFrame,
    settings: list[tuple[int, float]],
    predictors: Mapping[str, Predictor],
) -> DataFrame:
    """Compute ``mean_probability`` per ``model`` and ``setting_no``, fixing one feature to one value in every row."""

    def sum_predictions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for model, predict in predictors.items():
                totals = [
                    p.sum()
                    for p in _with_column_replaced(
                        predict, to_matrix(batch["features"]), settings
                    )
                ]
                yield pa.record_batch(
                    {"model": [model], "n": [len(batch)], "totals": [totals]}
                )

    partial_sums = rows.select("features").mapInArrow(
        sum_predictions, "model STRING, n BIGINT, totals ARRAY<DOUBLE>"
    )
    exploded = partial_sums.select(
        "model", "n", posexplode("totals").alias("setting_no", "total")
    )
    return exploded.groupBy("model", "setting_no").agg(
        expr("sum(total) / sum(n) AS mean_probability")
    )


def sample_background(
    train_df: DataFrame, key: str, predict: Predictor, size: int = 32, seed: int = 0
) -> np.ndarray:
    """Sample background rows at evenly spaced prediction quantiles to approximate the overall mean prediction."""
    candidates = to_matrix(
        uniform_sample(train_df, key, BACKGROUND_CANDIDATES, seed).toArrow()["features"]
    )
    size = min(size, len(candidates))
    ranks = ((np.arange(size) + 0.5) * len(candidates) / size).astype(int)
    return candidates[np.argsort(predict(candidates), kind="stable")[ranks]]


def shapley_values(
    rows: DataFrame,
    key: str,
    predict: Predictor,
    background: np.ndarray,
    used: np.ndarray | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``probability``, ``base_value`` (mean background prediction) and per-feature ``shapley``.

    Starting from each background row, features are replaced with the explained row's values in a random order and in
    reverse, and each change in prediction is attributed to the replaced feature (Štrumbelj and Kononenko 2014).
    The values are estimates, but they sum exactly to the probability minus the base value, and an unused feature gets
    exactly 0. If ``used`` lists the indices of the features the model uses, the others are skipped.
    """
    rng = np.random.default_rng(seed)
    permutations = [
        rng.permutation(background.shape[1] if used is None else used)
        for _ in background
    ]
    paths = [
        (baseline, order)
        for baseline, perm in zip(background, permutations)
        for order in (perm, perm[::-1])
    ]

    def explain(features: np.ndarray) -> dict:
        attributions = np.zeros(features.shape, order="F")
        for baseline, order in paths:
            perturbed = np.asfortranarray(
                np.broadcast_to(baseline, features.shape)
            ).copy(order="F")
            current = np.repeat(predict(baseline[None, :]), len(features))
            for feature in order:
                changed = features[:, feature] != baseline[feature]
                rows_to_score = (
                    slice(None) if changed.mean() > 0.5 else np.flatnonzero(changed)
                )
                if changed.any():
                    perturbed[:, feature] = features[:, feature]
                    updated = predict(perturbed[rows_to_score])
                    attributions[rows_to_score, feature] += (
                        updated - current[rows_to_score]
                    )
                    current[rows_to_score] = updated
        return {
            "probability": predict(features),
            "shapley": from_matrix(attributions / len(paths)),
        }

    explained = _explain_rows(
        rows, key, explain, "probability DOUBLE, shapley ARRAY<DOUBLE>"
    )
    return explained.select(
        key,
        "probability",
        lit(float(predict(background).mean())).alias("base_value"),
        "shapley",
    )


def local_surrogates(
    rows: DataFrame,
    key: str,
    predict: Predictor,
    stddevs: np.ndarray,
    rates: np.ndarray | None = None,
    n_samples: int = 400,
    repeats: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Explain each row's ``probability`` by fitting weighted linear models to predictions on perturbed samples (LIME).

    ``weights`` is each feature's effect per standard deviation, averaged over ``repeats`` fits, and ``weight_spread``
    is its standard deviation across fits. ``local_fit`` is the mean weighted R². ``stability`` is the mean Jaccard
    similarity of the fits' top five features. All rows share a repeat's noise, so its regression is solved only once.

    ``rates`` holds the fraction of ones for each binary feature, and NaN for other features. Binary features are
    sampled at that rate, so the model is evaluated only on valid values.
    """
    if repeats < 2:
        raise ValueError("measuring stability takes at least two repeats")
    n_features = len(stddevs)
    rng = np.random.default_rng(seed)
    rates = np.full(n_features, np.nan) if rates is None else rates
    is_binary, noise = ~np.isnan(rates), rng.normal(
        size=(repeats, n_samples, n_features)
    )
    binary_samples = rng.random(noise.shape) < rates
    noise = np.where(
        is_binary, (binary_samples - rates) / np.where(stddevs > 0, stddevs, 1), noise
    ) * (stddevs > 0)
    # A rare binary feature may be constant within a repeat, in which case that repeat cannot estimate its effect.
    noise *= np.ptp(noise, axis=1, keepdims=True) > 0
    kernel = np.exp(
        -np.square(noise * ~is_binary).sum(axis=2) / (2 * KERNEL_WIDTH**2 * n_features)
    )
    designs = np.concatenate([np.ones((repeats, n_samples, 1)), noise], axis=2)
    sqrt_kernel = np.sqrt(kernel)
    solvers = (
        np.linalg.pinv(designs * sqrt_kernel[:, :, None]) * sqrt_kernel[:, None, :]
    )

    def fit(features: np.ndarray, repeat: int) -> tuple[np.ndarray, np.ndarray]:
        shifts = np.where(is_binary, binary_samples[repeat], noise[repeat] * stddevs)
        perturbed = (
            features[block, None, :] * ~is_binary + shifts
            for block in row_blocks(len(features), shifts.size)
        )
        targets = np.concatenate(
            [predict(block.reshape(-1, n_features)) for block in perturbed]
        ).reshape(-1, n_samples)
        coefficients = targets @ solvers[repeat].T
        residual_ss = (
            np.square(targets - coefficients @ designs[repeat].T) @ kernel[repeat]
        )
        centred = targets - np.average(targets, axis=1, weights=kernel[repeat])[:, None]
        return coefficients[:, 1:], 1 - residual_ss / np.maximum(
            np.square(centred) @ kernel[repeat], PROBABILITY_CLIP
        )

    def explain(features: np.ndarray) -> dict:
        weights, r2_scores = map(
            np.array, zip(*(fit(features, repeat) for repeat in range(repeats)))
        )
        top_feature_masks = (-np.abs(weights)).argsort(axis=2).argsort(
            axis=2
        ) < COMPARED_FEATURES
        jaccard_scores = [
            (a & b).sum(axis=1) / (a | b).sum(axis=1)
            for a, b in combinations(top_feature_masks, 2)
        ]
        return {
            "probability": predict(features),
            "weights": from_matrix(weights.mean(axis=0)),
            "weight_spread": from_matrix(weights.std(axis=0, ddof=1)),
            "local_fit": r2_scores.mean(axis=0),
            "stability": np.mean(jaccard_scores, axis=0),
        }

    schema = """probability DOUBLE, weights ARRAY<DOUBLE>, weight_spread ARRAY<DOUBLE>, local_fit DOUBLE,
                stability DOUBLE"""
    return _explain_rows(rows, key, explain, schema)


def _explain_rows(
    rows: DataFrame, key: str, explain: Callable[[np.ndarray], dict], schema: str
) -> DataFrame:
    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(
                {key: batch[key]} | explain(to_matrix(batch["features"]))
            )

    return rows.select(key, "features").mapInArrow(
        explain_batches, f"{rows.select(key).schema.toDDL()}, {schema}"
    )


def _with_previous_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches with features lagged by one row. The first row is yielded last, with the final row's features."""
    first = previous = None
    for batch in filter(len, batches):
        if first is None:
            first = batch[:1]
            previous = to_matrix(batch[:1]["features"])
            batch = batch[1:]
        if len(batch):
            stacked = np.vstack([previous, to_matrix(batch["features"])])
            previous = stacked[-1:]
            yield batch, stacked[:-1]
    if first is not None:
        yield first, previous


def _with_column_replaced(
    predict: Predictor, features: np.ndarray, replacements
) -> Iterator[np.ndarray]:
    """Yield predictions for each (column index, new value or values) replacement, applied one at a time."""
    perturbed = np.array(features, order="F")
    for column, values in replacements:
        perturbed[:, column] = values
        yield predict(perturbed)
        perturbed[:, column] = features[:, column]


def _summed_log_loss(is_positive: np.ndarray, probabilities: np.ndarray) -> float:
    clipped = np.clip(probabilities, PROBABILITY_CLIP, 1 - PROBABILITY_CLIP)
    return -np.log(np.where(is_positive, clipped, 1 - clipped)).sum()
