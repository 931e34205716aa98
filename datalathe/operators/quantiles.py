"""Exact order statistics for groups of any size.

Spark's ``percentile`` keeps all distinct values of a group in one task. This module first aggregates to value counts,
which collapses heavily repeated values, and then computes cumulative counts across range partitions. Quantiles, ranks
and bins are plain expressions over the resulting table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, floor, lit, when

from datalathe.functions.columns import ColumnOrName, as_column
from datalathe.operators.ordering import with_running_totals

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the columns into ``column_name`` and a double ``value``, dropping nulls and NaN."""
    double_df = df.select(
        *keep, *(as_column(name).cast("double").alias(name) for name in columns)
    )
    unpivoted = double_df.unpivot(
        list(keep), [as_column(name) for name in columns], "column_name", "value"
    )
    return unpivoted.filter("value IS NOT NULL AND NOT isnan(value)")


def value_distribution(
    df: DataFrame, value: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and distinct ``value``, excluding nulls and NaN.

    ``n`` counts the rows with that value, ``n_before`` those with a smaller value and ``n_total`` the whole group.
    """
    values = df.select(*by, as_column(value).alias("value")).filter(
        "value IS NOT NULL AND NOT isnan(value)"
    )
    return with_running_totals(
        values.groupBy(*by, "value").agg(F.count("*").alias("n")), ["value"], ["n"], by
    )


def quantile(level: float) -> Column:
    """Build an aggregate that computes a linearly interpolated quantile over a :func:`value_distribution`."""
    if not 0 <= level <= 1:
        raise ValueError(f"a quantile level lies from 0 to 1, got {level}")
    index = (col("n_total") - 1) * float(level)
    low = F.max(when(col("n_before") <= floor(index), col("value"))).cast("double")
    high = F.max(when(col("n_before") <= ceil(index), col("value"))).cast("double")
    return when(low == high, low).otherwise(
        low + (high - low) * F.max(index - floor(index))
    )


def named_quantiles(levels: Mapping[str, float]) -> list[Column]:
    """Build one :func:`quantile` aggregate per entry of ``levels``, aliased to its key."""
    return [quantile(level).alias(name) for name, level in levels.items()]


def mean_rank(count: str = "n") -> Column:
    """Return the 1-based rank of each value in a :func:`value_distribution`. Ties get their average rank."""
    return col(f"{count}_before") + (col(count) + 1) / 2


def quantiles(
    df: DataFrame,
    value: ColumnOrName,
    levels: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the count ``n`` and one exact quantile per entry of ``levels`` for each group with non-missing values."""
    value_count = coalesce(F.sum("n"), lit(0)).alias("n")
    return (
        value_distribution(df, value, by)
        .groupBy(*by)
        .agg(value_count, *named_quantiles(levels))
    )
