"""Parse the fixed-width postal code file, geocode properties and build price maps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, log10, try_divide

from datalathe.functions.text import remove_spaces
from datalathe.operators.aggregates import Aggregate, amount_summary
from datalathe.operators.binning import Grid
from datalathe.operators.joins import lookup_join
from datalathe.operators.quantiles import quantiles
from datalathe.plans.property_roll import assessed_price
from datalathe.runtime import checkpoint, repartition_small_scan
from datalathe.sources.fixed_width import build_contiguous_layout, parse_fixed_width
from datalathe.sources.tables import load_table

# Field widths of a postal code record, in file order.
POSTAL_WIDTHS = {
    "postal_code": 6,
    "fsa": 3,
    "pr": 2,
    "cd_uid": 4,
    "csd_uid": 7,
    "csd_name": 70,
    "csd_type": 3,
    "ccs_code": 3,
    "sac": 3,
    "sac_type": 1,
    "ct_name": 7,
    "er": 2,
    "dpl": 4,
    "fed_uid": 5,
    "pop_centre": 4,
    "pop_centre_type": 1,
    "da_uid": 8,
    "block_code": 3,
    "rep_point_type": 1,
    "lat": 11,
    "lon": 13,
    "sli": 1,
    "pc_type": 1,
    "comm_name": 30,
    "dmt": 1,
    "h_dmt": 1,
    "birth_date": 8,
    "ret_date": 8,
    "po": 1,
    "qi": 3,
    "geo_source": 1,
    "size_class": 1,
}
POSTAL_LAYOUT = build_contiguous_layout(POSTAL_WIDTHS, numbers={"lat", "lon"})
MAIN_TOWN = "Port Averly"
NORTHERN_CUTOFF = 48.5
MAP_BINS = 30
MAP_AGGREGATES = ("mean", "median", "min", "max", "sum", "count")
LATITUDE_QUANTILES = {
    "min_lat": 0.0,
    "p50": 0.5,
    "p90": 0.9,
    "p95": 0.95,
    "p99": 0.99,
    "max_lat": 1.0,
}


def build_postal_code_lookup(lines: DataFrame) -> DataFrame:
    """Return one row per postal code with its line count, mean coordinates and first non-null town in file order."""
    fields = [
        field
        for field in POSTAL_LAYOUT
        if field.name in ("postal_code", "csd_name", "lat", "lon")
    ]
    records = parse_fixed_width(lines, fields).filter("postal_code IS NOT NULL")
    return records.groupBy("postal_code").agg(
        count("*").alias("line_count"),
        avg("lat").alias("lat"),
        avg("lon").alias("lon"),
        expr(
            "min_by(csd_name, line_no) FILTER (WHERE csd_name IS NOT NULL) AS csd_name"
        ),
    )


def geocoded_sales(tax_roll: DataFrame, locations: DataFrame) -> DataFrame:
    """Return all sold properties with coordinates and town; ``matched`` flags postal codes found in the lookup."""
    sales = tax_roll.filter("conveyance_price IS NOT NULL").select(
        "folio_id",
        "conveyance_price",
        remove_spaces("property_postal_code").alias("postal_code"),
    )
    geocoded = lookup_join(sales, locations, ["postal_code"])
    return geocoded.select(
        *sales.columns,
        "lat",
        "lon",
        "csd_name",
        col("line_count").isNotNull().alias("matched"),
    )


def town_points(sales: DataFrame, town: str = MAIN_TOWN) -> DataFrame:
    """Return ``lon``, ``lat`` and ``conveyance_price`` for the geocoded sales in ``town``."""
    return (
        sales.filter(col("csd_name") == town)
        .select("lon", "lat", "conveyance_price")
        .dropna()
    )


def sale_price_matrix(
    points: DataFrame, bins: int = MAP_BINS, aggregate: str | Aggregate = "mean"
) -> DataFrame:
    """Build a north-up, west-left matrix of sale ``prices`` using a custom aggregate or one of ``MAP_AGGREGATES``."""
    if isinstance(aggregate, str) and aggregate not in MAP_AGGREGATES:
        raise ValueError(
            f"unknown aggregate {aggregate!r}; choose from {MAP_AGGREGATES}"
        )
    grid = Grid.over(points, "lon", "lat", bins)
    if isinstance(aggregate, Aggregate):
        return grid.matrix(
            grid.aggregate(points, "conveyance_price", aggregate, "prices"), "prices"
        )
    if aggregate == "median":
        return grid.matrix(grid.medians(points, "conveyance_price", "prices"), "prices")
    return grid.matrix(
        grid.cells(points, expr(f"{aggregate}(conveyance_price) AS prices")), "prices"
    )


def prices_by_location(tax_roll: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the property count and total price for each geocoded postal code.

    The tax roll is pre-aggregated to one row per postal code, so hot keys do not skew the join.
    """
    totals = tax_roll.groupBy(
        remove_spaces("property_postal_code").alias("postal_code")
    ).agg(
        count("*").alias("properties"),
        count(assessed_price()).alias("priced"),
        F.sum(assessed_price().cast("double")).alias("price_total"),
    )
    return totals.join(
        locations.select("postal_code", "lat", "lon").dropna(), "postal_code"
    )


def price_map(
    totals: DataFrame, max_lat: float = NORTHERN_CUTOFF, bins: int = MAP_BINS
) -> tuple[Grid, DataFrame]:
    """Bin locations up to ``max_lat``; return the grid and its non-empty cells with the mean price and its log10."""
    filtered = checkpoint(totals.filter(col("lat") <= max_lat))
    grid = Grid.over(filtered, "lon", "lat", bins)
    mean_price = try_divide(F.sum("price_total"), F.sum("priced"))
    cells = grid.cells(
        filtered,
        F.sum("properties").alias("properties"),
        mean_price.alias("mean_price"),
    )
    return grid, cells.withColumn("log_price", log10("mean_price"))


def latitude_spread(tax_roll: DataFrame, locations: DataFrame) -> DataFrame:
    """Return a single row with the geocoded property count and latitude percentiles."""
    postal_codes = tax_roll.select(
        remove_spaces("property_postal_code").alias("postal_code")
    )
    geocoded = lookup_join(
        postal_codes, locations.select("postal_code", "lat"), ["postal_code"], "inner"
    )
    return quantiles(geocoded, "lat", LATITUDE_QUANTILES)


def postal_file_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the Latin-1 postal code file into its 32 typed fields."""
    return parse_fixed_width(
        repartition_small_scan(load_table(spark, data_dir, "postal_lines")),
        POSTAL_LAYOUT,
    )


def postal_code_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geocoding lookup table, with one coordinate pair and town per postal code."""
    return build_postal_code_lookup(load_table(spark, data_dir, "postal_lines"))


def conveyance_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sold property with its latitude, longitude and town, retaining unmatched sales."""
    return geocoded_sales(
        load_table(spark, data_dir, "property_tax"),
        postal_code_locations(spark, data_dir),
    )


def city_conveyance_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates and price of each geocoded sale in the largest town, for a point map."""
    return town_points(conveyance_geocode(spark, data_dir))


def city_conveyance_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest town's mean sale prices as a north-up 30x30 matrix."""
    points = checkpoint(city_conveyance_points(spark, data_dir))
    return sale_price_matrix(points).withColumnRenamed("prices", "mean_prices")


def property_latitude_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute property latitude percentiles, used to choose a map's northern cutoff."""
    return latitude_spread(
        load_table(spark, data_dir, "property_tax"),
        postal_code_locations(spark, data_dir),
    )


def property_price_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean assessed prices on a 30x30 grid, excluding northern outliers that would stretch its bounds."""
    totals = prices_by_location(
        load_table(spark, data_dir, "property_tax"),
        postal_code_locations(spark, data_dir),
    )
    _, cells = price_map(totals)
    return cells


def property_price_inequality_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trimmed mean (robust to outliers) and Gini coefficient of prices in each price map cell."""
    postal_code = remove_spaces("property_postal_code").alias("postal_code")
    price = assessed_price().alias("price")
    prices = repartition_small_scan(load_table(spark, data_dir, "property_tax")).select(
        postal_code, price
    )
    locations = postal_code_locations(spark, data_dir).select(
        "postal_code", "lat", "lon"
    )
    points = lookup_join(
        prices,
        locations.filter(col("lat") <= NORTHERN_CUTOFF),
        ["postal_code"],
        "inner",
    )
    points = checkpoint(points.drop("postal_code"))
    cells = Grid.over(points, "lon", "lat", MAP_BINS).aggregate(
        points, "price", amount_summary(), "prices"
    )
    return cells.selectExpr(
        "lon_bin", "lat_bin", "prices.n AS priced", "prices.trimmed_mean", "prices.gini"
    )
