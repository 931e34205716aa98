"""Feature synthesis, purchase forecasting and product recommendations for grocery shoppers."""

from collections.abc import Mapping
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    posexplode,
    sqrt,
    try_divide,
)

from datalathe.functions.columns import array_literal, as_column, quoted
from datalathe.operators.encoding import TopValueIndicators
from datalathe.operators.entity_sets import EntitySet, Relationship
from datalathe.operators.recommendation import recommend_new_items
from datalathe.operators.selection import CrossValidation, cross_validate_forest
from datalathe.operators.synthesis import (
    Aggregate,
    Attribute,
    Equals,
    Feature,
    Transform,
    synthesize_deep_features,
    flat_feature_matrix,
)
from datalathe.runtime import checkpoint
from datalathe.sources.tables import load_table

CUTOFF_DATE = date(2023, 3, 1)
FORECAST_DAYS = 28
FORECAST_PRODUCT = "Banana"

RELATIONSHIPS = [
    Relationship("shoppers", ["user_id"], "orders", ["user_id"]),
    Relationship("shoppers", ["user_id"], "lines", ["user_id"]),
    Relationship("orders", ["user_id", "order_id"], "lines", ["user_id", "order_id"]),
]
STACKED_PRIMITIVES = ["sum", "mean", "std", "min", "max", "median"]
CATEGORY_COLUMNS = ["product_name", "aisle_id", "department"]

ORDER_TIME = Aggregate("min", "lines", Attribute("order_time"))
ORDER_COUNT = Aggregate("count", "orders")
LINE_SET_FEATURES = {
    "lines": Aggregate("count", "lines"),
    "reordered_sum": Aggregate("total", "lines", Attribute("reordered")),
    "reordered_mean": Aggregate("mean", "lines", Attribute("reordered")),
    "products": Aggregate("num_unique", "lines", Attribute("product_name")),
    "aisles": Aggregate("num_unique", "lines", Attribute("aisle_id")),
    "departments": Aggregate("num_unique", "lines", Attribute("department")),
}
ORDER_FEATURES = LINE_SET_FEATURES | {
    "day": Transform("day", ORDER_TIME),
    "minute": Transform("minute", ORDER_TIME),
}
SHOPPER_FEATURES = LINE_SET_FEATURES | {"orders": ORDER_COUNT}
LINE_MODES = {
    column: Aggregate("mode", "lines", Attribute(column)) for column in CATEGORY_COLUMNS
}
BASELINE_FEATURES = {
    "top_product": LINE_MODES["product_name"],
    "top_aisle": LINE_MODES["aisle_id"],
    "top_order_product": Aggregate("mode", "orders", LINE_MODES["product_name"]),
    "top_order_department": Aggregate("mode", "orders", LINE_MODES["department"]),
    "sum_unique_products": Aggregate("sum", "orders", ORDER_FEATURES["products"]),
    "std_unique_aisles": Aggregate("std", "orders", ORDER_FEATURES["aisles"]),
    "median_minute": Aggregate("median", "orders", ORDER_FEATURES["minute"]),
    "top_day": Aggregate("mode", "orders", ORDER_FEATURES["day"]),
}
FORECAST_MODES = (
    LINE_MODES
    | {
        f"order_{name}": Aggregate("mode", "orders", mode)
        for name, mode in LINE_MODES.items()
    }
    | {"order_day": BASELINE_FEATURES["top_day"]}
)


class ForecastResult(NamedTuple):
    """The labelled feature ``matrix``, its feature ``definitions`` and the random forest's ``validation`` results."""

    matrix: DataFrame
    definitions: list[str]
    validation: CrossValidation


def compute_shopper_features(
    order_lines_df: DataFrame, features: Mapping[str, Feature]
) -> DataFrame:
    """Return one row per shopper with the features aliased to the given names. Order lines are deduplicated."""
    entity_set = EntitySet({"lines": order_lines_df}, RELATIONSHIPS)
    matrix_df = flat_feature_matrix(
        entity_set, "shoppers", ["user_id"], features.values(), distinct=True
    )
    return matrix_df.selectExpr(
        "user_id",
        *(
            f"{quoted(feature.name)} AS {quoted(name)}"
            for name, feature in features.items()
        ),
    )


def generate_feature_definitions(*extra_seeds: Feature) -> dict[str, Feature]:
    """Return the direct shopper features and each stacked primitive applied to each order feature, keyed by name."""
    seeds = {
        "shoppers": [*SHOPPER_FEATURES.values(), *extra_seeds],
        "orders": [*ORDER_FEATURES.values(), *extra_seeds],
    }
    return {
        feature.name: feature
        for feature in synthesize_deep_features(
            RELATIONSHIPS, "shoppers", seeds, STACKED_PRIMITIVES
        )
    }


def encode_mode_indicators(
    order_lines_df: DataFrame,
) -> tuple[DataFrame, list[TopValueIndicators]]:
    """One-hot encode each shopper's most frequent product, aisle and department; also return the fitted encoders."""
    modes_df = checkpoint(compute_shopper_features(order_lines_df, LINE_MODES))
    encoders = TopValueIndicators.fit_all(modes_df, list(LINE_MODES))
    indicator_structs = (
        F.struct(
            lit(encoder.column).alias("feature"),
            as_column(encoder.column).cast("string").alias("mode_value"),
            encoder.encode().alias("indicators"),
        )
        for encoder in encoders
    )
    return modes_df.select("user_id", inline(array(*indicator_structs))), encoders


def forecast_purchases(
    order_lines_df: DataFrame,
    product: str = FORECAST_PRODUCT,
    cutoff: date = CUTOFF_DATE,
) -> ForecastResult:
    """Use the order lines before ``cutoff`` to predict which shoppers buy the product in the next four weeks.

    Candidate features are stacked aggregates and one-hot encoded modes, including modes of per-order modes.
    """
    is_product = Equals(Attribute("product_name"), product)
    features = generate_feature_definitions(
        Aggregate("total", "lines", is_product), Aggregate("mean", "lines", is_product)
    )
    mode_features = {mode.name: mode for mode in FORECAST_MODES.values()}
    labelled_df = _build_labelled_features(
        order_lines_df, features | mode_features, product, cutoff
    )
    encoders = TopValueIndicators.fit_all(labelled_df, list(mode_features))
    indicators = [column for encoder in encoders for column in encoder.columns()]
    matrix_df = labelled_df.select(
        "user_id", *map(quoted, features), *indicators, "label"
    )
    feature_names = matrix_df.columns[1:-1]
    return ForecastResult(
        matrix_df,
        feature_names,
        cross_validate_forest(matrix_df, "user_id", "label", feature_names),
    )


def recommend_products(
    order_lines_df: DataFrame, cutoff: date = CUTOFF_DATE, top_n: int = 10
) -> DataFrame:
    """Recommend the top products each shopper has not yet bought, using only order lines before ``cutoff``."""
    return recommend_new_items(
        order_lines_df.filter(_before(cutoff)), "user_id", "product_name", top_n
    )


def shopper_feature_synthesis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 55 features per shopper in long format: direct features and six aggregates of eight order features."""
    features = generate_feature_definitions()
    short_names = {
        feature: name for name, feature in (SHOPPER_FEATURES | ORDER_FEATURES).items()
    }
    primitives = [
        "direct" if feature in short_names else feature.primitive
        for feature in features.values()
    ]
    base_names = [
        short_names.get(feature) or short_names[feature.base]
        for feature in features.values()
    ]
    values = posexplode(array(*map(as_column, features)).cast("array<double>")).alias(
        "place", "feature_value"
    )
    unpivoted_df = compute_shopper_features(
        _load_order_lines(spark, data_dir), features
    ).select("user_id", values)
    return unpivoted_df.select(
        "user_id",
        array_literal(primitives, "string")[col("place")].alias("primitive"),
        array_literal(base_names, "string")[col("place")].alias("base_feature"),
        "feature_value",
    )


def shopper_baseline_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline features: nested modes, sums and standard deviations of distinct counts, and order times."""
    return compute_shopper_features(
        _load_order_lines(spark, data_dir), BASELINE_FEATURES
    )


def shopper_feature_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each shopper's most frequent product, aisle and department (top ten values plus 'unknown')."""
    indicators_df, _ = encode_mode_indicators(_load_order_lines(spark, data_dir))
    return indicators_df


def banana_purchase_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict who buys bananas within four weeks, using a cross-validated random forest on ten generated features."""
    validation = forecast_purchases(_load_order_lines(spark, data_dir)).validation
    return validation.predictions.withColumn(
        "mean_auc", lit(validation.mean_auc).cast("double")
    )


def banana_mode_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each one-hot indicator of the shoppers' modes, including 'unknown', with the banana purchase label."""
    labelled_df = _build_labelled_features(
        _load_order_lines(spark, data_dir),
        FORECAST_MODES,
        FORECAST_PRODUCT,
        CUTOFF_DATE,
    )
    encoders = TopValueIndicators.fit_all(labelled_df, list(FORECAST_MODES))
    slot_structs = (
        F.struct(lit(encoder.column), encoder.slot(), encoder.column)
        for encoder in encoders
    )
    slots = array(
        *(
            struct.cast("STRUCT<feature STRING, slot INT, value STRING>")
            for struct in slot_structs
        )
    )
    counts_df = (
        labelled_df.select("label", inline(slots))
        .groupBy("feature", "slot")
        .agg(
            expr("max(if(slot > 0, value, NULL)) AS mode_value"),
            count("*").alias("shoppers"),
            F.sum("label").alias("buyers"),
        )
    )
    feature_window = Window.partitionBy("feature")
    total_shoppers, total_buyers = (
        F.sum(name).over(feature_window).cast("double")
        for name in ("shoppers", "buyers")
    )
    variance_product = (
        col("shoppers")
        * (total_shoppers - col("shoppers"))
        * total_buyers
        * (total_shoppers - total_buyers)
    )
    covariance = total_shoppers * col("buyers") - col("shoppers") * total_buyers
    return counts_df.withColumn(
        "correlation", try_divide(covariance, sqrt(variance_product))
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products each shopper has not yet bought, using collaborative filtering."""
    return recommend_products(_load_order_lines(spark, data_dir))


def _build_labelled_features(
    order_lines_df: DataFrame,
    features: Mapping[str, Feature],
    product: str,
    cutoff: date,
) -> DataFrame:
    """Compute shopper features before ``cutoff``, with a ``label`` for buying the product in the forecast window."""
    label_window_df = order_lines_df.filter(
        ~_before(cutoff) & _before(cutoff + timedelta(days=FORECAST_DAYS))
    )
    buyers_df = (
        label_window_df.filter(col("product_name") == product)
        .select("user_id", lit(1).alias("label"))
        .distinct()
    )
    labelled_df = compute_shopper_features(
        order_lines_df.filter(_before(cutoff)), features
    ).join(buyers_df, "user_id", "left")
    return checkpoint(labelled_df.withColumn("label", coalesce("label", lit(0))))


def _before(cutoff: date) -> Column:
    return col("order_time") < lit(cutoff.isoformat()).cast("timestamp_ntz")


def _load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "order_products")
