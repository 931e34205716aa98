"""Schema-driven exploratory data profiling. A value is considered missing if it is null or NaN."""

from collections.abc import Callable, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnan,
    kurtosis,
    lit,
    percentile_approx,
    posexplode,
    skewness,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType, NumericType

from datalathe.functions.columns import ColumnOrName, array_literal, as_column
from datalathe.functions.numeric import equal_width_bin, is_finite
from datalathe.operators.binning import spans
from datalathe.operators.ordering import top_per_group, with_running_totals
from datalathe.operators.quantiles import (
    QUARTILES,
    named_quantiles,
    quantile,
    unpivot_numeric_columns,
    value_distribution,
)
from datalathe.runtime import (
    checkpoint_with_metrics,
    create_literal_table,
    default_partition_count,
)

BOX_PLOT_QUANTILES = {"p05": 0.05, **QUARTILES, "p95": 0.95}
IQR_MULTIPLIER = 1.5
# Distinct counts have a standard error of 0.6%, and percentiles have a rank error of at most 0.1%.
SKETCH_BITS = 15
PERCENTILE_ACCURACY = 1000


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def is_missing(df: DataFrame, name: str) -> Column:
    """Return a predicate that is true where the column is null or NaN. Empty strings are not missing."""
    value = as_column(name)
    can_be_nan = isinstance(df.schema[name].dataType, DoubleType | FloatType)
    return value.isNull() | isnan(value) if can_be_nan else value.isNull()


def describe(df: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column."""
    columns = numeric_columns(df)

    def build_moment_aggs(name: str) -> list[Column]:
        value = _nan_to_null(df, name).cast("double")
        return [
            count(value).alias("n"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("std_value"),
        ]

    distribution = value_distribution(
        unpivot_numeric_columns(df, columns), "value", ["column_name"]
    )
    order_statistics = distribution.groupBy("column_name").agg(
        F.min("value").alias("min_value"),
        *named_quantiles(QUARTILES),
        F.max("value").alias("max_value"),
    )
    return _aggregate_per_column(df, columns, build_moment_aggs).join(
        order_statistics, "column_name", "left"
    )


def format_decimals(
    df: DataFrame, digits: int = 2, thousands: bool = False
) -> DataFrame:
    """Format floating-point columns as strings for display, without scientific notation."""
    pattern = f"%{',' if thousands else ''}.{digits}f"
    float_columns = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns(
        {
            name: when(
                as_column(name).isNotNull(), format_string(pattern, as_column(name))
            )
            for name in float_columns
        }
    )


def quick_profile(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute missing counts, approximate distinct counts and, for ``measures``, approximate quartiles in one scan."""

    def build_sketch_aggs(name: str) -> list[Column]:
        missing = is_missing(df, name)
        hll_sketch = hll_sketch_agg(
            when(~missing, xxhash64(as_column(name))), SKETCH_BITS
        )
        quartiles = lit(None).cast("array<double>")
        if name in measures:
            value = _nan_to_null(df, name).cast("double")
            quartiles = percentile_approx(
                value, list(QUARTILES.values()), PERCENTILE_ACCURACY
            )
        return [
            count("*").alias("row_count"),
            count_if(missing).alias("missing"),
            hll_sketch_estimate(hll_sketch).alias("distinct_values"),
            *(quartiles[i].alias(label) for i, label in enumerate(QUARTILES)),
        ]

    # A single task merges the sketches from every scan task, so cap the partition count regardless of input size.
    return _aggregate_per_column(
        df.coalesce(default_partition_count(df.sparkSession)),
        df.columns,
        build_sketch_aggs,
    )


def missing_value_summary(df: DataFrame, measure: ColumnOrName) -> DataFrame:
    """Return each column's missing count and percentage, and the mean ``measure`` where it is present and missing."""
    measure = as_column(measure)

    def build_missing_aggs(name: str) -> list[Column]:
        missing = is_missing(df, name)
        return [
            count_if(missing).alias("missing"),
            try_divide(100.0 * count_if(missing), count("*")).alias("missing_pct"),
            avg(when(~missing, measure)).alias("mean_kept"),
            avg(when(missing, measure)).alias("mean_dropped"),
        ]

    return _aggregate_per_column(df, df.columns, build_missing_aggs)


def value_counts(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the ``row_count`` and ``row_share`` of each combination of values, including nulls."""
    counts = df.groupBy(*map(as_column, columns)).agg(count("*").alias("row_count"))
    return counts.withColumn(
        "row_share", col("row_count") / df.select(count("*")).scalar()
    )


def missing_patterns(df: DataFrame) -> DataFrame:
    """Count the rows per missingness pattern. ``missing_columns`` is a sorted, comma-separated list of column names."""
    missing_names = (
        when(is_missing(df, name), lit(name)) for name in sorted(df.columns)
    )
    return value_counts(df, concat_ws(",", *missing_names).alias("missing_columns"))


def missing_correlation(df: DataFrame) -> DataFrame:
    """Compute ``both_missing`` and the nullity ``correlation`` for each pair of partially missing columns.

    Rows are aggregated by missingness pattern first, to avoid exploding every input row into column pairs.
    """
    names = sorted(df.columns)
    patterns = df.groupBy(
        array(*(is_missing(df, name).cast("int") for name in names)).alias("gaps")
    ).count()
    pairs = patterns.select("*", posexplode("gaps").alias("a", "in_a")).selectExpr(
        "*", "posexplode(gaps) (b, in_b)"
    )
    indicators = {
        "n": "1D",
        "n_a": "in_a",
        "n_b": "in_b",
        "both_missing": "in_a * in_b",
    }
    sums = (
        expr(f"sum(count * {indicator}) AS {name}")
        for name, indicator in indicators.items()
    )
    counts = pairs.filter("a < b").groupBy("a", "b").agg(*sums)
    return counts.filter("least(n_a, n_b) > 0 AND greatest(n_a, n_b) < n").select(
        *(
            array_literal(names, "string")[col(side)].alias(f"column_{side}")
            for side in "ab"
        ),
        "both_missing",
        expr(
            "(n * both_missing - double(n_a) * n_b) / sqrt((n - n_a) * n_a * (n - n_b) * n_b) AS correlation"
        ),
    )


def missing_rate_by_bin(df: DataFrame, along: str, bins: int = 20) -> DataFrame:
    """Bin the numeric column ``along`` and compute every other column's ``missing_share`` per ``bin``."""
    (span,) = spans(df, along)
    missing_rates = (
        struct(
            lit(name).alias("column_name"),
            avg(is_missing(df, name).cast("int")).alias("missing_share"),
        )
        for name in df.columns
        if name != along
    )
    binned = df.filter(is_finite(along)).groupBy(span.bin(along, bins).alias("bin"))
    bin_stats = binned.agg(
        count("*").alias("row_count"), array(*missing_rates).alias("shares")
    )
    return bin_stats.select("bin", "row_count", inline("shares"))


def category_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the frequency, share, rank and string length of each distinct non-null value in each column."""
    counts = _category_counts(df, columns).withColumn("one", lit(1))
    ranked = with_running_totals(
        counts, [desc("frequency"), "category"], ["one", "frequency"], ["column_name"]
    )
    return ranked.selectExpr(
        "column_name",
        "category",
        "frequency",
        "frequency / frequency_total AS value_share",
        "one_before + 1 AS value_rank",
        "length(category) AS value_length",
    )


def overview(df: DataFrame, bins: int = 50, top: int = 10) -> DataFrame:
    """Compute a histogram of each numeric column and the most frequent values of each non-numeric column.

    Each column's ``frequency`` sums to the row count over the kinds 'missing', 'bin' (``slot`` is the bin, between
    ``bin_low`` and ``bin_high``), 'value' (``slot`` is the rank of ``label``) and 'other' (all remaining values).
    """
    numeric_names = numeric_columns(df)
    categorical_names = [name for name in df.columns if name not in numeric_names]

    def build_stats_aggs(name: str) -> list[Column]:
        value = (
            when(is_finite(name), as_column(name))
            if name in numeric_names
            else lit(None)
        ).cast("double")
        missing_count = count_if(is_missing(df, name))
        return [
            missing_count.alias("missing"),
            (count("*") - missing_count).alias("present"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        ]

    aggregated = _aggregate_per_column(df, df.columns, build_stats_aggs)
    column_stats = create_literal_table(
        df.sparkSession, aggregated.collect(), aggregated.schema
    )
    report = column_stats.selectExpr(
        "column_name",
        "'missing' AS kind",
        "0 AS slot",
        "string(NULL) AS label",
        "missing AS frequency",
        "double(NULL) AS bin_low",
        "double(NULL) AS bin_high",
    )
    if numeric_names:
        report = report.unionByName(
            _histograms(df, numeric_names, column_stats, bins), allowMissingColumns=True
        )
    if categorical_names:
        report = report.unionByName(
            _top_values(df, categorical_names, column_stats, top),
            allowMissingColumns=True,
        )
    return report


def full_report(df: DataFrame, bins: int = 50, top: int = 10) -> DataFrame:
    """Extend :func:`overview` with each column's ``data_type`` and exact ``distinct_values`` count."""
    cleaned = df.select(*(_nan_to_null(df, name).alias(name) for name in df.columns))
    cardinalities = _category_counts(cleaned, df.columns).groupBy("column_name").count()
    dtypes = create_literal_table(
        df.sparkSession, df.dtypes, "column_name STRING, data_type STRING"
    )
    metadata = (
        dtypes.join(cardinalities, "column_name", "left")
        .fillna(0)
        .withColumnRenamed("count", "distinct_values")
    )
    return metadata.join(overview(df, bins, top), "column_name")


def distribution_shape(df: DataFrame, value: ColumnOrName) -> DataFrame:
    """Return one row with the skewness, excess kurtosis, exact percentiles, box plot whiskers and outlier count."""
    values = df.select(as_column(value).alias("value")).filter(
        "value IS NOT NULL AND NOT isnan(value)"
    )
    percentiles = (
        value_distribution(values, "value")
        .agg(*named_quantiles(BOX_PLOT_QUANTILES))
        .first()
        .asDict()
    )
    box_stats = {
        name: lit(percentile).cast("double") for name, percentile in percentiles.items()
    }
    fence_margin = IQR_MULTIPLIER * (box_stats["p75"] - box_stats["p25"])
    is_inlier = col("value").between(
        box_stats["p25"] - fence_margin, box_stats["p75"] + fence_margin
    )
    has_variance = F.min("value") < F.max("value")
    return values.agg(
        count("*").alias("n"),
        when(has_variance, skewness("value")).alias("skewness"),
        when(has_variance, kurtosis("value")).alias("excess_kurtosis"),
        *(percentile.alias(name) for name, percentile in box_stats.items()),
        F.min(when(is_inlier, col("value"))).alias("whisker_low"),
        F.max(when(is_inlier, col("value"))).alias("whisker_high"),
        count_if(~is_inlier).alias("outliers"),
    )


def normal_quantiles(df: DataFrame, value: ColumnOrName, steps: int = 20) -> DataFrame:
    """Compute normal Q-Q plot points, with the exact ``observed`` quantile of the finite values at each ``level``.

    ``expected`` is the matching quantile of a normal distribution with the same mean and sample standard deviation.
    """
    finite_values = df.select(when(is_finite(value), as_column(value)).alias("value"))
    values, metrics = checkpoint_with_metrics(
        finite_values, mean=avg("value"), deviation=stddev_samp("value")
    )
    mean, stddev = (lit(metrics[name]).cast("double") for name in ("mean", "deviation"))

    def build_qq_point(level: float) -> Column:
        expected = mean + stddev * NormalDist().inv_cdf(level)
        return struct(
            lit(level).alias("level"),
            quantile(level).alias("observed"),
            expected.alias("expected"),
        )

    points = array(*(build_qq_point(step / steps) for step in range(1, steps)))
    return (
        value_distribution(values, "value")
        .agg(points.alias("points"))
        .select(inline("points"))
    )


def compare_groups(df: DataFrame, value: str, by: str, bins: int = 10) -> DataFrame:
    """Compute a numeric column's box plot statistics and ``bin_counts`` per non-null category, using shared bins."""
    non_null_df = df.filter(as_column(by).isNotNull())
    (span,) = spans(non_null_df, value)
    distribution = value_distribution(non_null_df, value, [by]).withColumn(
        "bin", span.bin("value", bins)
    )
    bin_counts = (
        expr(f"sum(if(bin = {bin_number}, n, 0))") for bin_number in range(1, bins + 1)
    )
    return distribution.groupBy(by).agg(
        F.sum("n").alias("n"),
        F.min("value").alias("min_value"),
        *named_quantiles(QUARTILES),
        F.max("value").alias("max_value"),
        array(*bin_counts).alias("bin_counts"),
    )


def _nan_to_null(df: DataFrame, name: str) -> Column:
    return when(~is_missing(df, name), as_column(name))


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], build_aggs: Callable[[str], list[Column]]
) -> DataFrame:
    """Return one row per column with the aggregates from ``build_aggs``, all computed in a single scan."""
    rows = array(
        *(struct(lit(name).alias("column_name"), *build_aggs(name)) for name in columns)
    )
    return df.agg(rows.alias("rows")).select(inline("rows"))


def _category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    string_df = df.select(
        *(as_column(name).cast("string").alias(name) for name in columns)
    )
    unpivoted = string_df.unpivot([], None, "column_name", "category").filter(
        "category IS NOT NULL"
    )
    return unpivoted.groupBy("column_name", "category").agg(
        count("*").alias("frequency")
    )


def _histograms(
    df: DataFrame, columns: Sequence[str], column_stats: DataFrame, bins: int
) -> DataFrame:
    # column_stats has one row per column of the schema, so it is always small enough to broadcast.
    values = unpivot_numeric_columns(df, columns).join(
        broadcast(column_stats), "column_name"
    )
    bin_number = equal_width_bin("value", col("low"), col("high"), bins).alias("slot")
    counts = values.groupBy("column_name", "low", "high", bin_number).agg(
        count("*").alias("frequency")
    )
    return counts.selectExpr(
        "column_name",
        "'bin' AS kind",
        "slot",
        "frequency",
        f"low + (high - low) * (slot - 1) / {bins} AS bin_low",
        f"low + (high - low) * slot / {bins} AS bin_high",
    )


def _top_values(
    df: DataFrame, columns: Sequence[str], column_stats: DataFrame, top: int
) -> DataFrame:
    counts = _category_counts(df, columns).withColumnRenamed("category", "label")
    top_counts = top_per_group(
        counts, ["column_name"], [desc("frequency"), "label"], top, rank="slot"
    )
    other_counts = (
        top_counts.groupBy("column_name")
        .agg(F.sum("frequency").alias("listed"))
        .join(column_stats, "column_name")
        .filter("present > listed")
        .selectExpr(
            "column_name",
            "'other' AS kind",
            "0 AS slot",
            "present - listed AS frequency",
        )
    )
    return top_counts.withColumn("kind", lit("value")).unionByName(
        other_counts, allowMissingColumns=True
    )
