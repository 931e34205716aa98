"""Select the lookback window length whose events best predict a failure in the next minute.

Events are read once and aggregated to one row per group and minute. Counts for every window length are differences of
the same running totals, so additional lengths need no extra shuffle. A group has at most one row per minute, however
skewed the events are.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    inline,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from datalathe.functions.columns import ColumnOrName, as_column
from datalathe.operators.evaluation import roc_auc
from datalathe.operators.linear import LinearModel, fit_logistic
from datalathe.runtime import checkpoint, map_concurrently

RIDGE = 1e-4
_FEATURES = "array(ln(1 + connections), ln(1 + failures), failures / (1 + connections), sign(failures))"


@dataclass(frozen=True)
class WindowModel:
    """A window length and the classifier fitted on its counts, which is None if training lacked either label."""

    minutes: int
    classifier: LinearModel | None

    @classmethod
    def from_dict(cls, data: dict) -> "WindowModel":
        """Deserialize a model from the output of ``dataclasses.asdict``."""
        return cls(
            data["minutes"], data["classifier"] and LinearModel(**data["classifier"])
        )

    def probability(self) -> Column:
        """Return the probability of label 1 for rows from :func:`build_window_examples`."""
        return (
            self.classifier.probability()
            if self.classifier
            else lit(None).cast("double")
        )

    def score(self, minute_counts: DataFrame, group_col: str) -> DataFrame:
        """Predict the failure ``probability`` for each group and minute from the preceding window."""
        examples = build_window_examples(minute_counts, group_col, [self.minutes])
        return examples.withColumn("probability", self.probability()).drop("features")


class WindowSelection(NamedTuple):
    """Validation ``predictions``, the ROC AUC per window length, and the ``best`` model (None if no AUC is defined)."""

    predictions: DataFrame
    areas: dict[int, float | None]
    best: WindowModel | None


def aggregate_by_minute(
    events: DataFrame, group_col: str, time_col: str, is_failure: ColumnOrName
) -> DataFrame:
    """Count ``connections`` and ``failures`` per group and non-empty ``minute``, numbered from the Unix epoch."""
    grouped = events.groupBy(
        group_col, floor(unix_seconds(time_col) / 60).alias("minute")
    )
    return grouped.agg(
        count("*").alias("connections"),
        count_if(as_column(is_failure)).alias("failures"),
    )


def build_window_examples(
    minute_counts: DataFrame, group_col: str, lengths: Sequence[int]
) -> DataFrame:
    """Build one example per group, minute and window length.

    Counts and ``features`` come from the preceding window. ``label`` is 1 if the minute itself has a failure, else 0.
    """

    def sum_before(name: str, offset_minutes: int) -> Column:
        window_spec = (
            Window.partitionBy(group_col)
            .orderBy("minute")
            .rangeBetween(Window.unboundedPreceding, -offset_minutes - 1)
        )
        return coalesce(F.sum(name).over(window_spec), lit(0))

    def build_window_counts(length: int) -> Column:
        counts = (
            (sum_before(name, 0) - sum_before(name, length)).alias(name)
            for name in ("connections", "failures")
        )
        return struct(lit(length).alias("window_minutes"), *counts)

    minute_cols = timestamp_seconds(col("minute") * 60).alias("minute_start"), expr(
        "int(failures > 0) AS label"
    )
    with_windows = minute_counts.select(
        group_col,
        *minute_cols,
        array(*map(build_window_counts, lengths)).alias("windows"),
    )
    columns = [
        "window_minutes",
        group_col,
        "minute_start",
        "connections",
        "failures",
        "label",
    ]
    return with_windows.select("*", inline("windows")).select(
        *columns, expr(_FEATURES).alias("features")
    )


def select_window_length(
    minute_counts: DataFrame, group_col: str, lengths: Sequence[int], cutoff: datetime
) -> WindowSelection:
    """Fit a classifier per window length on the minutes before ``cutoff``, and validate on the remaining minutes.

    Predictions include each example's ``probability``, the ``auc`` of its window length, and ``is_best``, which marks
    the shortest length with the highest AUC. A validation window may start before the cutoff, as in production.
    """
    lengths = sorted(set(lengths))
    if not lengths or lengths[0] < 1 or cutoff.tzinfo is None:
        raise ValueError(
            f"give positive window lengths and a cutoff with a time zone, got {lengths} and {cutoff}"
        )
    examples = checkpoint(build_window_examples(minute_counts, group_col, lengths))
    is_train = col("minute_start") < cutoff
    length_col = col("window_minutes")
    # Collapse identical examples into one weighted row, so training cost barely grows with the length of the history.
    train_df = checkpoint(
        examples.filter(is_train).groupBy(length_col, "features", "label").count()
    )
    has_both_labels = train_df.select("label").distinct().count() == 2

    def fit(minutes: int) -> WindowModel:
        if not has_both_labels:
            return WindowModel(minutes, None)
        return WindowModel(
            minutes,
            fit_logistic(
                train_df.filter(length_col == minutes),
                "label",
                weight="count",
                ridge=RIDGE,
            ),
        )

    def select_by_length(values: Sequence[Column | float | None]) -> Column:
        return coalesce(
            *(
                when(length_col == length, value)
                for length, value in zip(lengths, values)
            )
        ).cast("double")

    models = map_concurrently(minute_counts.sparkSession, fit, lengths)
    predictions = examples.filter(~is_train).withColumn(
        "probability", select_by_length([model.probability() for model in models])
    )
    auc_df = roc_auc(
        predictions.dropna(subset="probability"),
        "label",
        "probability",
        ["window_minutes"],
    )
    auc_by_length = dict.fromkeys(lengths) | dict(auc_df.collect())
    models_with_auc = [
        model for model in models if auc_by_length[model.minutes] is not None
    ]
    best_model = max(
        models_with_auc, key=lambda model: auc_by_length[model.minutes], default=None
    )
    evaluation_cols = {
        "auc": select_by_length(list(auc_by_length.values())),
        "is_best": length_col == (best_model.minutes if best_model else 0),
    }
    return WindowSelection(
        predictions.drop("features").withColumns(evaluation_cols),
        auc_by_length,
        best_model,
    )
