"""Evaluation metrics for model predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    row_number,
    try_divide,
)

from datalathe.functions.columns import ColumnOrName, as_column
from datalathe.functions.numeric import log_loss, ratio_or_zero
from datalathe.operators.ordering import with_running_totals
from datalathe.operators.significance import two_sample_counts


def predicted_class(probability: ColumnOrName = "probability") -> Column:
    """Return 1 if the probability exceeds 0.5, otherwise 0."""
    return (as_column(probability) > 0.5).cast("int")


def accuracy(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return an aggregate expression for the fraction of 0/1 labels predicted correctly."""
    return avg((as_column(label) == as_column(prediction)).cast("double"))


def classification_metrics(
    df: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``examples``, ``accuracy`` and mean ``log_loss`` per group from the ``probability`` column."""
    return df.groupBy(*by).agg(
        count("*").alias("examples"),
        accuracy(label, predicted_class()).alias("accuracy"),
        avg(log_loss(label, "probability")).alias("log_loss"),
    )


def precision_recall_accuracy(
    df: DataFrame, label: str, prediction: ColumnOrName
) -> DataFrame:
    """Return one row with ``precision`` and ``recall`` for label 1 and overall ``accuracy``; null where undefined."""
    true_positives = F.sum(col(label) * as_column(prediction))
    return df.agg(
        try_divide(true_positives, F.sum(as_column(prediction))).alias("precision"),
        try_divide(true_positives, F.sum(label)).alias("recall"),
        accuracy(label, prediction).alias("accuracy"),
    )


def recall_and_f1(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``recall`` and ``f1`` for label 1 per group; 0 where undefined."""
    true_positives = F.sum(col(label) * col(prediction))
    return df.groupBy(*by).agg(
        ratio_or_zero(true_positives, F.sum(label)).alias("recall"),
        ratio_or_zero(2 * true_positives, F.sum(label) + F.sum(prediction)).alias("f1"),
    )


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact area under the ROC curve (``auc``) per group; null if the group is missing either class."""
    counts = two_sample_counts(df, score, col(label).cast("boolean"), *by)
    auc = expr(
        "try_divide(sum(b * (a_before + a / 2)), double(sum(a)) * sum(b)) AS auc"
    )
    return with_running_totals(counts, ["value"], ["a"], by).groupBy(*by).agg(auc)


def with_match_scores(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F-measure to ``found_pairs``, ``true_pairs`` and ``correct_pairs``; 0 if undefined."""
    return counts.select(
        "found_pairs",
        "true_pairs",
        "correct_pairs",
        ratio_or_zero("correct_pairs", "found_pairs").alias("match_precision"),
        ratio_or_zero("correct_pairs", "true_pairs").alias("match_recall"),
        ratio_or_zero(2 * col("correct_pairs"), expr("found_pairs + true_pairs")).alias(
            "f_measure"
        ),
    )


def epoch_metrics(training_log: DataFrame) -> DataFrame:
    """Summarise a training log by ``run_name``, ``epoch`` and ``phase``, and flag each run's best epoch.

    The log has one row per example, with its ``batch``, its ``loss`` and whether it was ``correct``. ``mean_loss``
    weights examples equally; ``batch_loss`` weights batches equally. ``is_best`` flags the earliest 'val' row with the
    run's highest validation accuracy, unless that accuracy is 0.
    """
    group_cols = ["run_name", "epoch", "phase"]
    batch_stats = training_log.groupBy(*group_cols, "batch").agg(
        count("*").alias("examples"),
        F.sum("loss").alias("loss"),
        count_if("correct").alias("correct"),
    )
    epoch_stats = batch_stats.groupBy(*group_cols).agg(
        F.sum("examples").alias("examples"),
        expr("sum(loss) / sum(examples) AS mean_loss"),
        expr("avg(loss / examples) AS batch_loss"),
        expr("sum(correct) / sum(examples) AS accuracy"),
    )
    rank = row_number().over(
        Window.partitionBy("run_name", "phase").orderBy(desc("accuracy"), "epoch")
    )
    return epoch_stats.withColumn(
        "is_best", (col("phase") == "val") & (col("accuracy") > 0) & (rank == 1)
    )
