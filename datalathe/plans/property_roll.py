"""Loading, profiling and price analysis of the property tax roll."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count, desc, log10, rank

from datalathe.functions.text import remove_spaces
from datalathe.operators import profiling
from datalathe.operators.binning import hexbin, histogram, with_quantile_bins
from datalathe.operators.correlation import pearson
from datalathe.operators.ordering import top_per_group
from datalathe.operators.pair_views import pair_views
from datalathe.operators.quantiles import QUARTILES, quantiles
from datalathe.operators.resampling import median_intervals
from datalathe.runtime import create_literal_table, repartition_small_scan
from datalathe.sources.tables import load_table

MILLION = 1e6
CATEGORY_COLUMNS = [
    "legal_type",
    "zoning_district",
    "street_name",
    "property_postal_code",
]
STUDY_DISTRICT = "V6A"
FIRST_YEAR = 1900
ROLL_YEAR = 2021


def assessed_price(year: str = "current") -> Column:
    """Return land value plus improvement value for the 'current' or 'previous' year; null if either is null."""
    return col(f"{year}_land_value") + col(f"{year}_improvement_value")


def with_assessed_prices(tax_roll: DataFrame) -> DataFrame:
    """Select property details with a normalized postal code join key and current and previous assessed prices."""
    return tax_roll.select(
        "folio_id",
        "legal_type",
        "narrative_legal",
        "year_built",
        remove_spaces("property_postal_code").alias("postal_code"),
        assessed_price("current").alias("current_price"),
        assessed_price("previous").alias("previous_price"),
        (assessed_price("current") / MILLION).alias("house_price"),
    )


def count_by_construction_year(tax_roll: DataFrame) -> DataFrame:
    """Count properties per valid construction year, rank the years by count and flag high-volume years."""
    valid_rows = tax_roll.filter(col("year_built").between(FIRST_YEAR, ROLL_YEAR))
    counts = valid_rows.groupBy("year_built").agg(count("*").alias("properties"))
    ranked = top_per_group(
        counts,
        [],
        [desc("properties"), "year_built"],
        ROLL_YEAR - FIRST_YEAR + 1,
        "year_rank",
    )
    return ranked.selectExpr(
        "*", "year_rank <= 20 AS in_top_20", "properties > 2000 AS over_2000"
    )


def get_district_houses(
    tax_roll: DataFrame, district: str = STUDY_DISTRICT
) -> DataFrame:
    """Return ``year_built`` and ``price`` (in dollars) for houses in a postal district, excluding null prices."""
    in_district = col("property_postal_code").startswith(district) & (
        col("year_built") >= FIRST_YEAR
    )
    return (
        tax_roll.filter(in_district)
        .select("year_built", assessed_price().alias("price"))
        .filter("price IS NOT NULL")
    )


def compute_yearly_quartiles(houses: DataFrame) -> DataFrame:
    """Compute price quartiles per construction year, in millions.

    Interpolating whole dollars is exact, so quartiles that are mathematically equal also compare equal.
    """
    dollar_quartiles = quantiles(houses, "price", QUARTILES, ["year_built"])
    scaled_cols = ((col(name) / MILLION).alias(name) for name in QUARTILES)
    return dollar_quartiles.select("year_built", col("n").alias("houses"), *scaled_cols)


def compute_quartile_correlations(quartiles_by_year: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations of construction year with each quartile, weighting years equally."""
    stack_args = ", ".join(f"{name[1:]}, {name}" for name in QUARTILES)
    unpivoted = quartiles_by_year.selectExpr(
        "year_built", f"stack(3, {stack_args}) AS (percentile_level, price)"
    )

    def average_rank(column: str) -> Column:
        # There is one row per year and percentile level, so window partitions stay small.
        window = Window.partitionBy("percentile_level").orderBy(column)
        return (rank().over(window) + count("*").over(window)) / 2

    ranked = unpivoted.withColumns(
        {"year_rank": average_rank("year_built"), "price_rank": average_rank("price")}
    )
    all_levels = create_literal_table(
        unpivoted.sparkSession,
        [(int(name[1:]),) for name in QUARTILES],
        "percentile_level INT",
    )
    return (
        ranked.unionByName(all_levels, allowMissingColumns=True)
        .groupBy("percentile_level")
        .agg(
            count("year_built").alias("year_count"),
            pearson("year_built", "price").alias("pearson"),
            pearson("year_rank", "price_rank").alias("spearman"),
        )
    )


def compute_price_year_hexbins(houses: DataFrame, grid_size: int = 20) -> DataFrame:
    """Count houses per hexagonal bin of construction year and price in millions."""
    return hexbin(houses, "year_built", "price", grid_size).select(
        "hex_x",
        "hex_y",
        col("centre_x").alias("centre_year"),
        (col("centre_y") / MILLION).alias("centre_price"),
        col("frequency").alias("houses"),
    )


def bootstrap_median_prices(
    tax_roll: DataFrame, legal_type: str = "STRATA"
) -> DataFrame:
    """Compute previous- and current-year median prices for ``legal_type``, with 95% bootstrap confidence intervals."""
    years = ["previous", "current"]
    prices = tax_roll.filter(col("legal_type") == legal_type).select(
        *(assessed_price(year).alias(year) for year in years)
    )
    intervals = median_intervals(
        prices.unpivot([], years, "price_kind", "price"), "price", ["price_kind"]
    )
    both_years = create_literal_table(
        tax_roll.sparkSession, [(year,) for year in years], "price_kind STRING"
    )
    return (
        both_years.join(intervals, "price_kind", "left")
        .fillna({"n": 0})
        .withColumnRenamed("median", "median_price")
    )


def property_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the tax roll's numeric columns."""
    return profiling.describe(_load_tax_roll(spark, data_dir).drop("folio_id"))


def property_quick_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column in a single scan, with approximate distinct counts and quartiles."""
    tax_roll = _load_tax_roll(spark, data_dir)
    return profiling.quick_profile(
        tax_roll, measures=profiling.numeric_columns(tax_roll.drop("folio_id"))
    )


def property_overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's missing count and either a 50-bin histogram or its ten most frequent values."""
    return profiling.overview(_load_tax_roll(spark, data_dir).drop("folio_id")).drop(
        "bin_low", "bin_high"
    )


def property_pair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report joint counts, conditional quartiles and correlations for each pair of columns."""
    return pair_views(
        repartition_small_scan(_load_tax_roll(spark, data_dir)).drop("folio_id")
    )


def property_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize missing values per column and the effect of dropping those rows on the mean price."""
    summary = profiling.missing_value_summary(
        _load_tax_roll(spark, data_dir), assessed_price()
    )
    return summary.withColumnsRenamed(
        {"mean_kept": "mean_price_kept", "mean_dropped": "mean_price_dropped"}
    )


def property_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with each missing-value pattern across columns."""
    return profiling.missing_patterns(_load_tax_roll(spark, data_dir))


def property_missing_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nullity correlations between columns, which can reveal missing values with a common cause."""
    return profiling.missing_correlation(_load_tax_roll(spark, data_dir))


def property_missing_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's missing rate in 20 ``folio_id`` bins to show where missing values are concentrated."""
    return profiling.missing_rate_by_bin(
        _load_tax_roll(spark, data_dir), along="folio_id"
    )


def property_price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute skewness, kurtosis, percentiles, box plot whiskers and outliers for current-year prices."""
    stats = profiling.distribution_shape(
        _load_tax_roll(spark, data_dir), assessed_price()
    )
    return stats.withColumnRenamed("skewness", "price_skewness")


def property_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 50-bin histogram of current-year prices, using a log10 scale so outliers don't dominate the range."""
    return histogram(_load_tax_roll(spark, data_dir), log10(assessed_price()), bins=50)


def property_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share, rank and length of each value in the categorical columns."""
    return profiling.category_profile(_load_tax_roll(spark, data_dir), CATEGORY_COLUMNS)


def construction_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count properties built per year since 1900, flagging the top 20 years and those with more than 2,000."""
    return count_by_construction_year(_load_tax_roll(spark, data_dir))


def price_percentiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact house price quartiles, in millions, per construction year in district V6A."""
    return compute_yearly_quartiles(
        get_district_houses(_load_tax_roll(spark, data_dir))
    )


def price_year_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate construction year with each price quartile to check whether newer houses in district V6A cost more."""
    return compute_quartile_correlations(price_percentiles_by_year(spark, data_dir))


def price_year_hexbin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count houses in district V6A per hexagonal bin of construction year and price."""
    return compute_price_year_hexbins(
        get_district_houses(_load_tax_roll(spark, data_dir))
    )


def strata_median_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median strata prices with 95% bootstrap confidence intervals to assess the year-over-year change."""
    return bootstrap_median_prices(_load_tax_roll(spark, data_dir))


def conveyance_price_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median sale price by floor area decile and construction year decile."""
    sales = (
        _load_tax_roll(spark, data_dir)
        .select("conveyance_price", "floor_area", "year_built")
        .dropna()
    )
    binned = with_quantile_bins(
        sales, {"floor_area": "area_bin", "year_built": "year_bin"}, bins=10
    )
    bin_cols = ["area_bin", "year_bin"]
    means = binned.groupBy(*bin_cols).agg(
        count("*").alias("sold"),
        avg("floor_area").alias("mean_area"),
        avg("year_built").alias("mean_year"),
        avg("conveyance_price").alias("mean_price"),
    )
    return means.join(
        quantiles(binned, "conveyance_price", {"median_price": 0.5}, bin_cols).drop(
            "n"
        ),
        bin_cols,
    )


def _load_tax_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "property_tax")
