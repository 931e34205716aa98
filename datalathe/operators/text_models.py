"""Binary bag-of-words text classifiers. A model is a table of word weights, applied with a join."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    explode_outer,
    inline,
    lit,
    log,
    rint,
    struct,
    try_divide,
    when,
)

from datalathe.functions.numeric import sigmoid
from datalathe.functions.text import WORD_PATTERN, words
from datalathe.operators.evaluation import classification_metrics
from datalathe.operators.joins import Lookup, lookup_join
from datalathe.runtime import checkpoint, collect_bounded, create_literal_table

logger = logging.getLogger(__name__)

MAX_INFORMATIVE_WORDS = 1_000_000
# Weights are rounded to multiples of this so that sums are exact and scores do not depend on summation order.
_WEIGHT_UNIT = 2.0**-30


@dataclass(frozen=True)
class TextClassifier:
    """Linear model: the log odds of label 1 are ``bias`` plus the weights of distinct words matching ``pattern``."""

    weights: DataFrame
    bias: float
    pattern: str = WORD_PATTERN

    def score(self, texts: DataFrame, keys: Sequence[str], text: str) -> DataFrame:
        """Return each text's ``keys`` and ``probability``. Null text is treated as empty; unseen words are ignored."""
        tokens = texts.select(
            *keys,
            explode_outer(array_distinct(words(text, self.pattern))).alias("word"),
        )
        weights_by_text = lookup_join(tokens, self.weights, ["word"]).groupBy(*keys)
        return weights_by_text.agg(
            _probability(col("weight"), self.bias).alias("probability")
        )

    def save(self, path: str) -> None:
        """Write the classifier to a new directory."""
        settings = create_literal_table(
            self.weights.sparkSession,
            [(self.bias, self.pattern)],
            "bias DOUBLE, pattern STRING",
        )
        settings.write.parquet(f"{path}/settings")
        self.weights.write.parquet(f"{path}/weights")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextClassifier":
        """Load a saved classifier."""
        return cls(
            spark.read.parquet(f"{path}/weights"),
            *spark.read.parquet(f"{path}/settings").first(),
        )


class TuningResult(NamedTuple):
    """The best classifier, plus the training and held-out accuracy and log loss for each smoothing value."""

    best: TextClassifier
    trials: list[Row]


class WordCounts:
    """Document frequency of each word in the training texts with label 0 (``n0``) and label 1 (``n1``)."""

    def __init__(self, training: DataFrame, text: str, label: str):
        self._examples = training.select(
            array_distinct(words(text)).alias("words"), col(label).alias("label")
        )
        # Append a null sentinel word to every text so the same aggregation also counts the texts per label.
        with_sentinel = array_append("words", lit(None).cast("string"))
        tokens = self._examples.select(explode(with_sentinel).alias("word"), "label")
        counts = tokens.groupBy("word").agg(
            *(
                count_if(col("label") == class_id).alias(f"n{class_id}")
                for class_id in (0, 1)
            )
        )
        self.counts = Lookup(counts, ["word"])
        totals = self.counts.table.agg(
            F.max("n0"), F.max("n1"), F.sum("n0"), F.sum("n1")
        ).first()
        self.texts = [totals[class_id] or 0 for class_id in (0, 1)]
        self.mentions = [
            (totals[2 + class_id] or 0) - self.texts[class_id] for class_id in (0, 1)
        ]
        self.prior = math.log((self.texts[1] + 1) / (self.texts[0] + 1))

    def bayes_weight(self, smoothing: float) -> Column:
        """Return a word's smoothed log-likelihood ratio of label 1 to label 0, as an expression over ``counts``."""
        negative, positive = (
            (col(f"n{class_id}") + smoothing)
            / (self.mentions[class_id] + smoothing * max(self.counts.row_count, 1))
            for class_id in (0, 1)
        )
        return log(positive / negative)

    def naive_bayes(self, smoothing: float = 1.0) -> TextClassifier:
        """Fit naive Bayes on all words. On short texts it is as accurate as slower models (Wang and Manning 2012)."""
        weights = self.counts.table.dropna().select(
            "word", self.bayes_weight(smoothing).alias("weight")
        )
        return TextClassifier(weights, self.prior)

    def logistic_regression(self, evidence: float = 1.0) -> TextClassifier:
        """Fit a logistic regression on the informative words. Suited to long, noisy texts with few predictive words.

        A word is selected if its association with the label gives a log-likelihood gain above ``evidence`` times the
        log of the vocabulary size. At 1, this threshold is roughly the largest gain expected by chance for any word.
        """
        doc_freq = col("n0") + col("n1")
        gain = lit(0.0)
        for class_id in (0, 1):
            class_prior = self.texts[class_id] / max(sum(self.texts), 1)
            n = col(f"n{class_id}")
            for observed, total in (
                (n, doc_freq),
                (self.texts[class_id] - n, sum(self.texts) - doc_freq),
            ):
                gain += when(
                    observed > 0,
                    observed * log(try_divide(observed, total * class_prior)),
                ).otherwise(0.0)
        informative_words = self.counts.table.dropna().filter(
            gain > evidence * math.log(self.counts.row_count + 1)
        )
        vocabulary = sorted(
            row.word
            for row in collect_bounded(
                informative_words, MAX_INFORMATIVE_WORDS, "words; ask more evidence"
            )
        )
        weights, bias = [], self.prior
        if vocabulary:
            vectorizer = CountVectorizerModel.from_vocabulary(
                vocabulary, inputCol="words", outputCol="features"
            )
            estimator = LogisticRegression(
                regParam=0.1 / sum(self.texts), standardization=False, tol=1e-4
            )
            model = estimator.fit(
                checkpoint(
                    vectorizer.transform(self._examples).drop("words").hint("rebalance")
                )
            )
            weights = zip(vocabulary, model.coefficients.toArray().tolist())
            bias = model.intercept
        return TextClassifier(
            create_literal_table(
                informative_words.sparkSession, weights, "word STRING, weight DOUBLE"
            ),
            bias,
        )


def tune_naive_bayes(
    training: DataFrame,
    held_out: DataFrame,
    key: str,
    text: str,
    label: str,
    smoothing_grid: Sequence[float] = (1.0, 10.0),
) -> TuningResult:
    """Fit on ``training`` and select the smoothing with the lowest ``held_out`` log loss, defaulting to the first."""
    word_counts = WordCounts(training, text, label)
    word_col = explode_outer(array_distinct(words(text))).alias("word")
    training_tokens, held_out_tokens = (
        df.select(lit(phase).alias("phase"), key, label, word_col)
        for phase, df in (("train", training), ("held_out", held_out))
    )
    probabilities = {
        value: _probability(word_counts.bayes_weight(value), word_counts.prior)
        for value in smoothing_grid
    }
    score_structs = (
        struct(lit(value).alias("smoothing"), prob.alias("probability"))
        for value, prob in probabilities.items()
    )
    by_text = word_counts.counts.attach_to(
        training_tokens.union(held_out_tokens)
    ).groupBy("phase", key, label)
    scored = by_text.agg(array(*score_structs).alias("settings")).select(
        "phase", label, inline("settings")
    )
    trials = sorted(
        classification_metrics(scored, label, ["smoothing", "phase"]).collect()
    )
    for trial in trials:
        logger.info(
            "smoothing %s on %s: %d examples, accuracy %.4f, log loss %.4f", *trial
        )
    losses = {
        trial.smoothing: trial.log_loss for trial in trials if trial.phase == "held_out"
    }
    return TuningResult(
        word_counts.naive_bayes(min(losses, key=losses.get, default=smoothing_grid[0])),
        trials,
    )


def _probability(weight: Column, bias: float) -> Column:
    """Aggregate one text's word weights into the probability of label 1."""
    return sigmoid(
        bias + coalesce(F.sum(rint(weight / _WEIGHT_UNIT)), lit(0.0)) * _WEIGHT_UNIT
    )
