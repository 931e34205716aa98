"""Classical hypothesis tests, each computed from a table of value counts."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    log,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from datalathe.functions.columns import ColumnOrName, as_column
from datalathe.functions.numeric import is_finite, normal_cdf
from datalathe.operators.ordering import with_running_totals
from datalathe.operators.quantiles import value_distribution
from datalathe.runtime import checkpoint, checkpoint_with_metrics, collect_bounded

MAX_TABLE_COLUMNS = 1000
# Critical value of the Kolmogorov distribution at the 5% significance level.
KS_CRITICAL_VALUE = 1.358


def contingency_table(df: DataFrame, row: str, column: str) -> DataFrame:
    """Return ``observed`` counts and ``expected`` counts under independence for each value pair of two columns.

    Unobserved combinations are included. ``row`` may have any cardinality, while ``column`` is limited to
    ``MAX_TABLE_COLUMNS`` distinct values. Rows with a null in either column are dropped.
    """
    observed = checkpoint(
        df.dropna(subset=[row, column])
        .groupBy(row, column)
        .agg(count("*").alias("observed"))
    )
    totals = collect_bounded(
        observed.groupBy(column).sum("observed"),
        MAX_TABLE_COLUMNS,
        f"values of {column}",
    )
    if not totals:
        return observed.withColumn("expected", lit(0.0))
    grand_total = sum(total for _, total in totals)
    margins = array(
        *(
            struct(lit(level).alias(column), lit(float(n)).alias("total"))
            for level, n in totals
        )
    )
    cells = (
        observed.groupBy(row)
        .agg(F.sum("observed").alias("row_total"))
        .select("*", inline(margins))
    )
    return cells.join(observed, [row, column], "left").select(
        row,
        column,
        coalesce("observed", lit(0)).alias("observed"),
        (col("row_total") * col("total") / grand_total).alias("expected"),
    )


def independence_test(df: DataFrame, row: str, column: str) -> DataFrame:
    """Return the :func:`contingency_table` with ``chi_squared``, ``g_statistic`` and ``dof`` added to every row."""
    observed = col("observed")
    expected = col("expected")
    cells = checkpoint(contingency_table(df, row, column))
    statistics = struct(
        F.sum((observed - expected) ** 2 / expected).alias("chi_squared"),
        (2 * F.sum(when(observed > 0, observed * log(observed / expected)))).alias(
            "g_statistic"
        ),
        ((count_distinct(row) - 1) * (count_distinct(column) - 1))
        .cast("int")
        .alias("dof"),
    )
    return cells.withColumn("test", cells.agg(statistics).scalar()).select(
        *cells.columns, "test.*"
    )


def chi_squared_p_value(statistic: float, dof: int) -> float:
    """Return the upper-tail p-value of a chi-squared or G statistic under the null hypothesis of independence."""
    if statistic <= 0 or dof < 1:
        return 1.0
    half_stat = statistic / 2
    powers = (i + dof % 2 / 2 for i in range(dof // 2))
    series_sum = sum(
        math.exp(power * math.log(half_stat) - half_stat - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, series_sum + (math.erfc(math.sqrt(half_stat)) if dof % 2 else 0.0))


def two_sample_counts(
    df: DataFrame, value: ColumnOrName, is_sample_b: Column, *group_by: str
) -> DataFrame:
    """Count the occurrences of each distinct finite ``value`` in sample A (``a``) and sample B (``b``)."""
    grouped = df.filter(is_finite(value) & is_sample_b.isNotNull()).groupBy(
        *group_by, as_column(value).cast("double").alias("value")
    )
    return grouped.agg(
        count_if(~is_sample_b).alias("a"), count_if(is_sample_b).alias("b")
    )


def two_sample_tests(
    df: DataFrame, value: ColumnOrName, is_sample_b: Column
) -> DataFrame:
    """Compare sample B to A using Student's t (pooled variance) and the Mann-Whitney U with its tie-corrected z-score.

    U is the number of pairs where B is higher, plus half the ties. It is computed from cumulative counts, without
    materialising the pairs.
    """
    counts = two_sample_counts(df, value, is_sample_b).selectExpr(
        "*", "a * value AS sum_a", "b * value AS sum_b"
    )
    sums = with_running_totals(
        counts, ["value"], ["a", "b", "sum_a", "sum_b"]
    ).selectExpr(
        "coalesce(sum(a), 0) AS n_a",
        "coalesce(sum(b), 0) AS n_b",
        "try_divide(sum(sum_b), sum(b)) - try_divide(sum(sum_a), sum(a)) AS difference",
        """sum(a * pow(value - try_divide(sum_a_total, a_total), 2)
             + b * pow(value - try_divide(sum_b_total, b_total), 2)) AS squares""",
        "coalesce(sum(b * (a_before + a / 2)), 0) AS u_statistic",
        "sum((a + b) * (pow(a_total + b_total, 2) - pow(a + b, 2))) AS untied",
    )
    return sums.selectExpr(
        "*", "n_a + n_b AS n", "double(n_a) * n_b AS pairs"
    ).selectExpr(
        "n_a",
        "n_b",
        "try_divide(difference, sqrt(try_divide(squares * n, (n - 2) * pairs))) AS t_statistic",
        "n - 2 AS dof",
        "u_statistic",
        "try_divide(u_statistic - pairs / 2, sqrt(try_divide(pairs * untied / 12, double(n) * (n - 1)))) AS u_z",
    )


def normality_test(df: DataFrame, value: ColumnOrName) -> DataFrame:
    """Return one row with the Kolmogorov-Smirnov distance to a normal distribution with the sample's mean and stddev.

    ``looks_normal`` uses the 5% critical value for a fully specified distribution, so it under-rejects when the
    parameters are estimated from the data. ``ks_distance`` and ``looks_normal`` are null if there are fewer than two
    distinct values.
    """
    finite_df = df.select(when(is_finite(value), as_column(value)).alias("value"))
    values, metrics = checkpoint_with_metrics(
        finite_df, mean=avg("value"), deviation=stddev_samp("value")
    )
    mean, stddev = (lit(metrics[name]).cast("double") for name in ("mean", "deviation"))
    distribution = value_distribution(values, "value").withColumn(
        "z", try_divide(col("value") - mean, stddev)
    )
    fitted_cdf = normal_cdf("z")
    ecdf_lower = expr("n_before / n_total")
    ecdf_upper = expr("(n_before + n) / n_total")
    distance = when(
        col("n") < col("n_total"),
        greatest(fitted_cdf - ecdf_lower, ecdf_upper - fitted_cdf),
    )
    summary = distribution.agg(
        coalesce(F.sum("n"), lit(0)).alias("n"),
        mean.alias("mean_value"),
        stddev.alias("std_value"),
        F.max(distance).alias("ks_distance"),
    )
    return summary.withColumn(
        "looks_normal", col("ks_distance") * sqrt("n") <= KS_CRITICAL_VALUE
    )
