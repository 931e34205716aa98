"""Property valuation using a regression model trained on recorded sales."""

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, lit, log, when

from datalathe.functions.hashing import in_hash_sample
from datalathe.functions.text import remove_spaces
from datalathe.operators.joins import lookup_join
from datalathe.operators.quantiles import quantiles
from datalathe.plans.geocoding import build_postal_code_lookup
from datalathe.runtime import checkpoint_with_metrics
from datalathe.sources.tables import load_table

TEST_FRACTION = 0.2
# Grid cell sizes in degrees. The model fits a separate price coefficient for each cell.
CELL_DEGREES = (0.5, 0.1, 0.02)
MAIN_TYPES = ("STRATA", "LAND")
RIDGE_PENALTY = 0.02
# Clamp log(estimate / geometric mean price) to this magnitude so estimates stay bounded for any input.
MAX_LOG_RATIO = 12


class ValuationResult(NamedTuple):
    """Each property's ``split_name``, coordinates and ``estimate``, and the model (``None`` without training sales)."""

    estimates: DataFrame
    model: PipelineModel | None


def geocode_roll(roll_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lon`` to the tax roll by postal code, producing the input a fitted model expects."""
    normalized_df = roll_df.withColumn(
        "postal_code", remove_spaces("property_postal_code")
    )
    return lookup_join(
        normalized_df, locations_df.select("postal_code", "lat", "lon"), ["postal_code"]
    )


def estimate_property_prices(
    roll_df: DataFrame, locations_df: DataFrame
) -> ValuationResult:
    """Fit a robust regression of log price on 80% of the sales, then score the entire tax roll.

    Features cover areas, years, type, zoning and location. The folio ID and assessed values are excluded.
    """
    sale_split = when(in_hash_sample("folio_id", TEST_FRACTION), "test").otherwise(
        "train"
    )
    split_name = when(col("conveyance_price") > 0, sale_split).otherwise("unsold")
    properties_df = geocode_roll(roll_df, locations_df).withColumn(
        "split_name", split_name
    )
    train_df = properties_df.filter("split_name = 'train'").drop("narrative_legal")
    train_df, metrics = checkpoint_with_metrics(
        train_df.hint("rebalance"), typical=exp(avg(log("conveyance_price")))
    )
    model = None
    estimates_df = properties_df.withColumn("estimate", lit(None).cast("double"))
    if geomean_price := metrics["typical"]:
        model = _build_price_pipeline(geomean_price).fit(
            train_df.withColumn("label", log(col("conveyance_price") / geomean_price))
        )
        estimates_df = model.transform(properties_df)
    return ValuationResult(
        estimates_df.select(
            "folio_id", "split_name", "lat", "lon", "conveyance_price", "estimate"
        ),
        model,
    )


def compute_holdout_errors(estimates_df: DataFrame) -> DataFrame:
    """Return one row with the number of test sales, ``n``, and their median and 90th percentile relative error."""
    relative_error = F.abs(col("estimate") / col("conveyance_price") - 1)
    return quantiles(
        estimates_df.filter("split_name = 'test'"),
        relative_error,
        {"median_error": 0.5, "p90_error": 0.9},
    )


def property_price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode every property, sold or unsold, and estimate its price from its attributes and location."""
    locations_df = build_postal_code_lookup(load_table(spark, data_dir, "postal_lines"))
    return estimate_property_prices(
        load_table(spark, data_dir, "property_tax"), locations_df
    ).estimates


def _build_price_pipeline(geomean_price: float) -> Pipeline:
    """Build the pipeline that adds ``estimate`` to geocoded rows. Missing or invalid values get their own category."""
    log_floor_area, log_lot_area = (
        f"if({area} BETWEEN 1 AND 1e9, ln({area}), NULL)"
        for area in ("floor_area", "lot_area")
    )
    legal_type = "upper(trim(legal_type))"
    categories = [
        legal_type,
        "zoning_district",
        "year_built DIV 10",
        "big_improvement_year DIV 10",
    ]
    categories += [
        f"{legal_type}, isnull({area})" for area in (log_floor_area, log_lot_area)
    ]
    categories += [
        f"floor(lat / {cell_size}), floor(lon / {cell_size})"
        for cell_size in CELL_DEGREES
    ]
    terms = ", ".join(
        f"concat_ws(' ', {index}, {category})"
        for index, category in enumerate(categories)
    )
    # Centre the log areas on a typical house and add interaction terms with the property type.
    areas = (f"{log_floor_area} - 5", f"{log_lot_area} - 6")
    type_conditions = ["true", *(f"{legal_type} = '{name}'" for name in MAIN_TYPES)]
    size_exprs = ", ".join(
        f"nvl(if({condition}, {area}, NULL), 0)"
        for area in areas
        for condition in type_conditions
    )
    size_columns = [
        f"size_{index}" for index in range(len(areas) * len(type_conditions))
    ]
    feature_exprs = f"array({terms}) AS terms, stack(1, {size_exprs}) AS ({', '.join(size_columns)})"
    price_expr = f"{geomean_price!r}D * exp(least(greatest(prediction, -{MAX_LOG_RATIO}), {MAX_LOG_RATIO}))"
    stages = [
        SQLTransformer(statement=f"SELECT *, {feature_exprs} FROM __THIS__"),
        CountVectorizer(
            inputCol="terms", outputCol="indicators", vocabSize=(1 << 31) - 1
        ),
        VectorAssembler(inputCols=[*size_columns, "indicators"], outputCol="features"),
        LinearRegression(loss="huber", regParam=RIDGE_PENALTY, maxIter=60),
        SQLTransformer(statement=f"SELECT *, {price_expr} AS estimate FROM __THIS__"),
    ]
    return Pipeline(stages=stages)
