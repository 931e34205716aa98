"""A/B test analysis of a search interface, based on its raw JSON log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, lit, when

from datalathe.operators.resampling import bonferroni, permutation_test
from datalathe.operators.significance import independence_test, two_sample_tests
from datalathe.runtime import create_literal_table, repartition_small_scan
from datalathe.sources.json_files import parse_json_lines
from datalathe.sources.tables import load_table

LOG_FIELDS = "is_instructor BOOLEAN, search_ui STRING, search_count BIGINT"
SIGNIFICANCE_LEVEL = 0.01


def parse_search_log(raw_df: DataFrame) -> DataFrame:
    """Parse each ``json_line`` of the search log into a row, with nulls for malformed values."""
    return parse_json_lines(repartition_small_scan(raw_df), "json_line", LOG_FIELDS)


def filter_participants(log_df: DataFrame) -> DataFrame:
    """Return the parsed log records assigned to variant A or B."""
    return log_df.filter(col("search_ui").isin("A", "B"))


def run_permutation_tests(log_df: DataFrame, replicates: int = 10_000) -> DataFrame:
    """Run permutation tests of B against A for all users and for instructors, with a Bonferroni correction."""
    populations = {"all": lit(True), "instructors": col("is_instructor")}
    memberships = array_compact(
        array(*(when(is_member, name) for name, is_member in populations.items()))
    )
    participants_df = filter_participants(log_df).withColumn(
        "population", explode(memberships)
    )
    tests_df = permutation_test(
        participants_df,
        "search_count",
        col("search_ui") == "B",
        ["population"],
        replicates,
    )
    populations_df = create_literal_table(
        log_df.sparkSession, [(name,) for name in populations], "population STRING"
    )
    adjusted_p = bonferroni(col("p_value"), len(populations))
    results_df = populations_df.join(tests_df, "population", "left").fillna(
        0, ["n_a", "n_b"]
    )
    return results_df.withColumns(
        {"adjusted_p": adjusted_p, "significant": adjusted_p < SIGNIFICANCE_LEVEL}
    )


def run_independence_tests(log_df: DataFrame) -> DataFrame:
    """Run chi-squared and G-tests of independence between instructor status and variant assignment."""
    return independence_test(filter_participants(log_df), "is_instructor", "search_ui")


def run_two_sample_tests(log_df: DataFrame) -> DataFrame:
    """Compare the search counts of B against A with Student's t-test and the Mann-Whitney U test."""
    return two_sample_tests(
        filter_participants(log_df), "search_count", col("search_ui") == "B"
    )


def search_ab_permutation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether variant B changes searches per user, for all users and instructors, using 10,000 permutations."""
    return run_permutation_tests(
        parse_search_log(load_table(spark, data_dir, "search_log"))
    )


def search_independence_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether instructor status and variant assignment are independent."""
    return run_independence_tests(
        parse_search_log(load_table(spark, data_dir, "search_log"))
    )


def search_two_sample_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check the A/B result with Student's t-test and the Mann-Whitney U test."""
    return run_two_sample_tests(
        parse_search_log(load_table(spark, data_dir, "search_log"))
    )
