"""Latent Dirichlet allocation using online variational Bayes (Hoffman, Blei and Bach 2010).

Per-document topic inference dominates the runtime. Spark ML runs it one document at a time, and repeats it if a pass
samples a document twice; here each task runs it once per document, vectorized over many documents. The update steps
and random draws match ``pyspark.ml.clustering.LDA`` with fixed priors and a subsampling rate and learning offset of 1,
so the same seed produces the same model in both.

The input has one row per document: its ``key``, the vocabulary indices of its words (``places``), and their counts
(``occurrences``).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id
from pyspark.sql.types import StructType

from datalathe.functions.vectors import from_matrix
from datalathe.runtime import checkpoint

LEARNING_DECAY = 0.51
# A document has converged once the mean absolute change in its topic weights is at most this value.
TOLERANCE = 1e-3
# Target size of a vectorized group (documents x words x topics), small enough to fit in the CPU cache.
CELLS_PER_GROUP = 1 << 18
_GAMMA_INIT_SHAPE = 100.0
# Spark ML infers the final topic distributions with this seed, regardless of the training seed.
_INFERENCE_SEED = 1_421_925_485
_DIGAMMA_SHIFTS = np.arange(7.0)[:, None]
# Coefficients of 1 / x through 1 / (x + 6), followed by those of the even powers of 1 / (x + 6).
_DIGAMMA_WEIGHTS = -1 / np.array(
    [1, 1, 1, 1, 1, 1, 2, 12, -120, 252, -240, 132, -32760 / 691, 12, -8160 / 3617]
)


class LDAResult(NamedTuple):
    """Each document's ``key`` and topic distribution (``topic_shares``), and the topic-word probability matrix."""

    shares: DataFrame
    probabilities: np.ndarray


def fit_lda(
    counts_df: DataFrame, vocab_size: int, num_topics: int, num_passes: int, seed: int
) -> LDAResult:
    """Fit an LDA model and infer each document's topic distribution. Empty documents get a uniform distribution.

    Each pass samples the corpus with replacement at a rate of 1. Only the topic-word sums are collected to the driver.
    """
    if num_topics < 2 or num_passes < 0:
        raise ValueError(
            f"topics must be at least 2 and passes not negative, got {num_topics} and {num_passes}"
        )
    spark = counts_df.sparkSession
    counts_df = checkpoint(
        counts_df.withColumns(
            {"task": spark_partition_id(), "row": monotonically_increasing_id()}
        )
    )
    num_partitions = counts_df.rdd.getNumPartitions()
    rng = spark._jvm.java.util.Random(seed)
    num_updates = 0
    weights = _random_gamma_init(
        spark, rng.nextLong(), num_topics * vocab_size
    ).reshape(num_topics, vocab_size)
    for _ in range(num_passes):
        sampled_df = counts_df.sample(True, 1.0, rng.nextLong())
        if sampled_df.isEmpty():
            continue
        num_updates, base_seed = num_updates + 1, rng.nextLong()
        initial_gammas = np.array(
            [
                _random_gamma_init(spark, base_seed + partition_id, num_topics)
                for partition_id in range(num_partitions)
            ]
        )
        if (
            expected_counts := _expected_topic_word_counts(
                sampled_df, weights, initial_gammas
            )
        ).any():
            weights += (1 + num_updates) ** -LEARNING_DECAY * (
                expected_counts + 1 / num_topics - weights
            )
    distributions_df = _infer_topic_distributions(
        counts_df, weights, _random_gamma_init(spark, _INFERENCE_SEED, num_topics)
    )
    return LDAResult(distributions_df, weights / weights.sum(axis=1, keepdims=True))


def _random_gamma_init(spark: SparkSession, seed: int, size: int) -> np.ndarray:
    """Sample gamma-distributed values near 1 with the same random number generator as Spark ML."""
    random = spark._jvm.org.apache.commons.math3.random
    distributions = spark._jvm.breeze.stats.distributions
    rng = random.MersenneTwister()
    # Seeding MersenneTwister directly would pass a small seed as an int, which it treats differently from a long.
    random.RandomDataGenerator(rng).reSeed(seed)
    gamma_dist = distributions.Gamma(
        _GAMMA_INIT_SHAPE, 1 / _GAMMA_INIT_SHAPE, distributions.RandBasis(rng)
    )
    return np.fromstring(gamma_dist.sample(size).mkString(" "), sep=" ")


def _expected_topic_word_counts(
    sampled_df: DataFrame, weights: np.ndarray, initial_gammas: np.ndarray
) -> np.ndarray:
    """Compute the sample's expected topic-word counts. Each partition starts from its row of ``initial_gammas``."""
    broadcast_model = sampled_df.sparkSession.sparkContext.broadcast(
        (_exp_expected_log_beta(weights), initial_gammas)
    )
    topic_cols = [f"topic_{topic}" for topic in range(len(weights))]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        word_factors, initial_gammas = broadcast_model.value
        sums = np.zeros(word_factors.T.shape)
        for batch in filter(len, batches):
            _, first_indices, sample_counts = np.unique(
                batch["row"].to_numpy(), return_index=True, return_counts=True
            )
            docs = _DocumentBatch(batch.take(first_indices))
            topic_factors = _exp_digamma(
                _infer_topic_weights(
                    docs, word_factors, initial_gammas[batch["task"][0].as_py()]
                )
            )
            pending = docs.by_length
            while len(pending):
                rows, pending = docs.split(pending, len(topic_cols))
                word_ids, word_counts = docs.padded(rows)
                ratios = _normalized_word_counts(
                    _gather_word_factors(word_ids, word_factors),
                    word_counts * sample_counts[rows, None],
                    topic_factors[rows],
                )
                for topic_sums, topic_factor in zip(sums, topic_factors[rows].T):
                    np.add.at(
                        topic_sums,
                        word_ids.ravel(),
                        (ratios * topic_factor[:, None]).ravel(),
                    )
        seen_word_ids = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [seen_word_ids, *(sums * word_factors.T)[:, seen_word_ids]],
            ["place", *topic_cols],
        )

    partial_sums_df = sampled_df.drop("key").mapInArrow(
        compute_partial_sums,
        ", ".join(["place BIGINT", *(f"{name} DOUBLE" for name in topic_cols)]),
    )
    word_ids, *totals = (
        column.to_numpy()
        for column in partial_sums_df.groupBy("place")
        .sum(*topic_cols)
        .toArrow()
        .columns
    )
    broadcast_model.destroy()
    expected_counts = np.zeros_like(weights)
    expected_counts[:, word_ids] = totals
    return expected_counts


def _infer_topic_distributions(
    counts_df: DataFrame, weights: np.ndarray, initial_gamma: np.ndarray
) -> DataFrame:
    broadcast_factors = counts_df.sparkSession.sparkContext.broadcast(
        _exp_expected_log_beta(weights)
    )

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gamma = _infer_topic_weights(
                _DocumentBatch(batch), broadcast_factors.value, initial_gamma
            )
            distributions = from_matrix(gamma / gamma.sum(axis=1, keepdims=True))
            yield pa.record_batch({"key": batch["key"], "topic_shares": distributions})

    schema = StructType(
        [counts_df.schema["key"], *StructType.fromDDL("topic_shares ARRAY<DOUBLE>")]
    )
    return counts_df.mapInArrow(infer_partition, schema)


class _DocumentBatch:
    """The word counts of a record batch, processed in groups of documents of similar length."""

    def __init__(self, batch: pa.RecordBatch):
        self.lengths = batch["places"].value_lengths().to_numpy()
        self.offsets = self.lengths.cumsum() - self.lengths
        self.places = batch["places"].flatten().to_numpy()
        self.occurrences = batch["occurrences"].flatten().to_numpy()
        self.by_length = np.argsort(self.lengths, kind="stable")[
            np.count_nonzero(self.lengths == 0) :
        ]

    def split(self, pending: np.ndarray, num_topics: int) -> list[np.ndarray]:
        """Split the ``pending`` rows, sorted by ascending document length, into the next group and the remainder."""
        lengths = self.lengths[
            pending[: CELLS_PER_GROUP // num_topics // self.lengths[pending[0]]]
        ]
        group_size = np.count_nonzero(
            np.arange(1, len(lengths) + 1) * lengths * num_topics <= CELLS_PER_GROUP
        )
        return np.split(pending, [max(1, group_size)])

    def padded(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a group's word IDs and counts as matrices, padding shorter documents with zero counts."""
        columns = np.arange(self.lengths[rows[-1]])
        is_word = columns < self.lengths[rows, None]
        flat_indices = self.offsets[rows, None] + columns * is_word
        return self.places[flat_indices], np.where(
            is_word, self.occurrences[flat_indices], 0.0
        )


def _infer_topic_weights(
    docs: _DocumentBatch, word_factors: np.ndarray, initial_gamma: np.ndarray
) -> np.ndarray:
    """Infer each document's topic weights (gamma). Slow-converging documents carry over to the next group."""
    gamma = np.where(docs.lengths[:, None] > 0, initial_gamma, 1.0)
    pending = docs.by_length
    while len(pending):
        rows, pending = docs.split(pending, len(initial_gamma))
        word_ids, word_counts = docs.padded(rows)
        gamma[rows], is_unconverged = _iterate_until_partly_converged(
            _gather_word_factors(word_ids, word_factors), word_counts, gamma[rows]
        )
        pending = np.concatenate([rows[is_unconverged], pending])
    return gamma


def _iterate_until_partly_converged(
    word_factors: np.ndarray, word_counts: np.ndarray, gamma: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Update the unconverged rows of ``gamma`` until a third have converged. Return it with a mask of the rest."""
    is_unconverged = np.ones(len(gamma), bool)
    while 3 * np.count_nonzero(is_unconverged) > 2 * len(gamma):
        topic_factors = _exp_digamma(gamma)
        new_gamma = (
            topic_factors
            * (
                word_factors
                @ _normalized_word_counts(word_factors, word_counts, topic_factors)[
                    :, :, None
                ]
            )[:, :, 0]
            + 1 / gamma.shape[1]
        )
        change = np.abs(new_gamma - gamma).sum(axis=1)
        np.copyto(gamma, new_gamma, where=is_unconverged[:, None])
        is_unconverged &= change > TOLERANCE * gamma.shape[1]
    return gamma, is_unconverged


def _normalized_word_counts(
    word_factors: np.ndarray, word_counts: np.ndarray, topic_factors: np.ndarray
) -> np.ndarray:
    """Divide each word's count by its weight under the document's topic mixture."""
    normalizers = (topic_factors[:, None, :] @ word_factors)[:, 0]
    normalizers += 1e-100
    return np.divide(word_counts, normalizers, out=normalizers)


def _exp_expected_log_beta(weights: np.ndarray) -> np.ndarray:
    """Return the exponential of each word's expected log probability, with shape (words, topics)."""
    return np.ascontiguousarray(
        _exp_digamma(weights).T / _exp_digamma(weights.sum(axis=1))
    )


def _gather_word_factors(word_ids: np.ndarray, word_factors: np.ndarray) -> np.ndarray:
    """Look up the factors for a group's words, with shape (documents, topics, words)."""
    return np.ascontiguousarray(word_factors.take(word_ids, axis=0).transpose(0, 2, 1))


def _exp_digamma(values: np.ndarray) -> np.ndarray:
    """Compute exp(digamma(x)) for x > 0 using the asymptotic series at x + 6 minus the six terms 1 / (x + i)."""
    shifted = values.ravel() + _DIGAMMA_SHIFTS
    terms = np.empty((len(_DIGAMMA_WEIGHTS), values.size))
    np.divide(1.0, shifted, out=terms[:7])
    np.square(terms[6], out=terms[7])
    np.square(terms[7], out=terms[8])
    np.multiply(terms[7:9], terms[8], out=terms[9:11])
    np.multiply(terms[7:11], terms[10], out=terms[11:])
    # Spark ML's digamma is lower by up to 3e-9. The error grows over passes, so apply the same offset to match it.
    inv_square = 1 / np.square(
        np.maximum(shifted[0], shifted[0] - np.floor(shifted[0]) + 49)
    )
    offset = inv_square * inv_square * (inv_square / 126 - 1 / 60)
    return (shifted[6] * np.exp(_DIGAMMA_WEIGHTS @ terms + offset)).reshape(
        values.shape
    )
