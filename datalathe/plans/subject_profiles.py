"""Exploratory analysis of the job training study subjects: previews, samples, distributions and correlations."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from datalathe.functions.numeric import all_finite
from datalathe.operators.binning import with_quantile_bins
from datalathe.operators.concordance import kendall_correlations
from datalathe.operators.correlation import correlations
from datalathe.operators.ordering import (
    in_leading_fraction,
    uniform_sample,
    with_position,
)
from datalathe.operators.profiling import compare_groups
from datalathe.operators.quantiles import QUARTILES, quantiles
from datalathe.sources.tables import load_table

NUMERIC_COLUMNS = ["age", "educ", "height", "re74", "re75", "re78", "weight"]
MAX_WEIGHT_KG = 150
MAX_HEIGHT_CM = 200
PREVIEW_ROWS = 5
SCATTER_SAMPLE_SIZE = 1000


def subject_row_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number subjects in file order (``person_id``) and flag the first five, all but the last five, and the first 80%."""
    position = col("position")
    return with_position(
        _load_subjects(spark, data_dir).select("person_id"), ["person_id"]
    ).select(
        "person_id",
        position.alias("row_position"),
        (position < PREVIEW_ROWS).alias("in_first_five"),
        (position < col("row_total") - PREVIEW_ROWS).alias("before_last_five"),
        in_leading_fraction(4, 5).alias("is_train"),
    )


def subject_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of 1,000 subjects for a scatter plot of height and weight."""
    measurements_df = (
        _load_subjects(spark, data_dir).select("person_id", "height", "weight").dropna()
    )
    return uniform_sample(measurements_df, "person_id", SCATTER_SAMPLE_SIZE)


def subject_age_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics and histograms of age by sex, using ten shared bins."""
    age_stats_df = compare_groups(_load_subjects(spark, data_dir), "age", by="sex")
    return age_stats_df.withColumnsRenamed(
        {"min_value": "min_age", "max_value": "max_age"}
    )


def subject_weight_by_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight quartiles per height decile, an outlier-robust summary of their relationship."""
    measurements_df = (
        _load_subjects(spark, data_dir)
        .select("height", "weight")
        .filter(all_finite(["height", "weight"]))
    )
    binned_df = with_quantile_bins(measurements_df, {"height": "height_bin"}, bins=10)
    bounds_df = binned_df.groupBy("height_bin").agg(
        F.min("height").alias("min_height"), F.max("height").alias("max_height")
    )
    return bounds_df.join(
        quantiles(binned_df, "weight", QUARTILES, ["height_bin"]), "height_bin"
    )


def subject_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations, with and without implausible heights and weights."""
    is_plausible = (col("weight") <= MAX_WEIGHT_KG) & (col("height") <= MAX_HEIGHT_CM)
    row_filters = {"all": lit(True), "filtered": is_plausible}
    return correlations(
        _load_subjects(spark, data_dir),
        list(combinations(NUMERIC_COLUMNS, 2)),
        row_filters,
    )


def subject_kendall_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Kendall's tau, the correlation most robust to outliers and the many zero earnings."""
    return kendall_correlations(
        _load_subjects(spark, data_dir), list(combinations(NUMERIC_COLUMNS, 2))
    )


def _load_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "study_subjects")
