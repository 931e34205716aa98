"""Jobs that process the property assessment roll and the postal code file."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from datalathe.jobs.output import Output, Report, collect_first_row
from datalathe.operators import profiling
from datalathe.operators.binning import histogram
from datalathe.operators.pair_views import pair_views
from datalathe.plans import geocoding, property_roll, valuation
from datalathe.runtime import repartition_small_scan
from datalathe.sources.fixed_width import parse_fixed_width, read_layout
from datalathe.sources.lines import read_lines
from datalathe.sources.tables import SCHEMAS, is_parquet, read_records, read_table

SERIES_YEARS = (1990, 2018)
HISTOGRAM_YEARS = (1990, 2020)


def load_roll(
    spark: SparkSession, out: Output, *, roll: str, separator: str = ";"
) -> Report:
    """Load the assessment roll from delimited text into a typed table with assessed prices."""
    raw_df = read_table(spark, roll, "property_tax", separator)
    return {
        "rows": out.table("roll", property_roll.with_assessed_prices(raw_df)).count(),
        "columns": len(raw_df.columns),
    }


def profile_table(
    spark: SparkSession,
    out: Output,
    *,
    table: str,
    schema: str = "",
    separator: str = ",",
    ids: Sequence[str] = (),
) -> Report:
    """Profile any table: a per-column overview, missing values, summary statistics and pairwise column summaries.

    Delimited text requires a ``schema`` DDL string. Columns in ``ids`` are excluded from the pairwise summaries.
    """
    df = read_records(spark, table, schema, separator)
    out.table("overview", profiling.full_report(df))
    out.table("pairs", pair_views(repartition_small_scan(df).drop(*ids)))
    out.table("missing_patterns", profiling.missing_patterns(df))
    out.table("missing_correlation", profiling.missing_correlation(df))
    if profiling.numeric_columns(df):
        out.csv(
            "summary_readable",
            profiling.format_decimals(out.table("summary", profiling.describe(df))),
        )
    return {"rows": df.count(), "columns": len(df.columns)}


def construction_report(
    spark: SparkSession, out: Output, *, roll: str, separator: str = ";"
) -> Report:
    """Count properties by construction year, and write a time series and histogram for recent years."""
    properties_df = read_table(spark, roll, "property_tax", separator)
    year = col("year_built")
    yearly_counts_df = out.table(
        "years", property_roll.count_by_construction_year(properties_df)
    )
    out.table(
        "recent_series",
        yearly_counts_df.filter(year.between(*SERIES_YEARS)).select(year, "properties"),
    )
    out.table(
        "recent_histogram",
        histogram(properties_df.filter(year.between(*HISTOGRAM_YEARS)), year, bins=10),
    )
    return collect_first_row(
        properties_df.agg(
            (100 * avg(year.isNull().cast("double"))).alias("year_missing_pct")
        )
    )


def price_study(
    spark: SparkSession,
    out: Output,
    *,
    roll: str,
    separator: str = ",",
    district: str = property_roll.STUDY_DISTRICT,
) -> Report:
    """Correlate one district's house prices with construction year, and test the change in the median strata price."""
    properties_df = read_table(spark, roll, "property_tax", separator)
    houses_df = property_roll.get_district_houses(properties_df, district)
    quartiles_df = out.table(
        "quartiles", property_roll.compute_yearly_quartiles(houses_df)
    )
    out.table("correlations", property_roll.compute_quartile_correlations(quartiles_df))
    out.table("hexbin", property_roll.compute_price_year_hexbins(houses_df))
    out.table("median_intervals", property_roll.bootstrap_median_prices(properties_df))
    return collect_first_row(
        quartiles_df.agg(count("*").alias("years"), F.sum("houses").alias("houses"))
    )


def parse_postal_file(
    spark: SparkSession, out: Output, *, lines: str, layout: str = ""
) -> Report:
    """Parse a Latin-1 fixed-width file into typed fields, using a ``layout`` CSV or the default postal code layout."""
    fields = read_layout(spark, layout) if layout else geocoding.POSTAL_LAYOUT
    records_df = out.table(
        "records", parse_fixed_width(_read_postal_lines(spark, lines), fields)
    )
    return {"non_empty_lines": records_df.count(), "fields": len(fields)}


def build_locations(spark: SparkSession, out: Output, *, lines: str) -> Report:
    """Convert the postal code file into the location lookup table used by the mapping jobs."""
    return {
        "postal_codes": out.table(
            "locations",
            geocoding.build_postal_code_lookup(_read_postal_lines(spark, lines)),
        ).count()
    }


def geocode_sales(
    spark: SparkSession,
    out: Output,
    *,
    sales: str,
    locations: str,
    schema: str = SCHEMAS["property_tax"],
    town: str = geocoding.MAIN_TOWN,
    bins: int = geocoding.MAP_BINS,
    aggregate: str = "mean",
) -> Report:
    """Geocode property sales from a CSV file, and map one town's prices by mean, median, min, max, sum or count."""
    sales_df = read_records(
        spark, sales, schema, multiline=schema == SCHEMAS["property_tax"]
    )
    geocoded_df = out.table(
        "sales", geocoding.geocoded_sales(sales_df, spark.read.parquet(locations))
    )
    points_df = out.table("town_points", geocoding.town_points(geocoded_df, town))
    _write_map(
        out,
        "town_map",
        geocoding.sale_price_matrix(points_df, bins, aggregate),
        "prices",
        bins,
    )
    return collect_first_row(
        geocoded_df.agg(count("*").alias("sales"), count_if("matched").alias("matched"))
    )


def map_prices(
    spark: SparkSession,
    out: Output,
    *,
    roll: str,
    locations: str,
    separator: str = ";",
    max_lat: float = geocoding.NORTHERN_CUTOFF,
    bins: int = geocoding.MAP_BINS,
) -> Report:
    """Map mean assessed prices up to ``max_lat``, and report the latitude distribution to help choose that cutoff."""
    properties_df = read_table(spark, roll, "property_tax", separator)
    locations_df = spark.read.parquet(locations)
    grid, cells_df = geocoding.price_map(
        geocoding.prices_by_location(properties_df, locations_df), max_lat, bins
    )
    _write_map(
        out,
        "price_map",
        grid.matrix(out.table("cells", cells_df), "mean_price"),
        "mean_price",
        bins,
    )
    return {
        "latitudes": collect_first_row(
            geocoding.latitude_spread(properties_df, locations_df)
        )
    }


def estimate_prices(
    spark: SparkSession,
    out: Output,
    *,
    roll: str,
    locations: str,
    separator: str = ";",
    model: str = "",
) -> Report:
    """Estimate every property's price with a saved ``model``, or fit and save one and report its holdout error."""
    properties_df = read_table(spark, roll, "property_tax", separator)
    locations_df = spark.read.parquet(locations)
    if model:
        predictions_df = PipelineModel.load(model).transform(
            valuation.geocode_roll(properties_df, locations_df)
        )
        return {
            "properties": out.table(
                "estimates", predictions_df.select("folio_id", "estimate")
            ).count()
        }
    estimates_df, fitted_model = valuation.estimate_property_prices(
        properties_df, locations_df
    )
    if fitted_model:
        fitted_model.save(out.path("model"))
    return collect_first_row(
        valuation.compute_holdout_errors(out.table("estimates", estimates_df))
    )


def _read_postal_lines(spark: SparkSession, path: str) -> DataFrame:
    return (
        read_table(spark, path, "postal_lines")
        if is_parquet(path)
        else read_lines(spark, path)
    )


def _write_map(
    out: Output, name: str, matrix_df: DataFrame, value_col: str, bins: int
) -> None:
    """Write a single CSV file with ``bins`` rows ordered north to south and one column per longitude bin."""
    lon_exprs = (f"{value_col}[{i}] AS lon_{i + 1}" for i in range(bins))
    out.csv(
        name,
        matrix_df.selectExpr("row_no", "lat_bin", *lon_exprs)
        .repartition(1)
        .sortWithinPartitions("row_no"),
    )
