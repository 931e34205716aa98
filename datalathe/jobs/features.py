"""Jobs that build features from related tables and use them for prediction."""

from datetime import date

from pyspark.sql import SparkSession

from datalathe.jobs.output import Output, Report, collect_rows
from datalathe.operators.entity_sets import EntitySet, Relationship
from datalathe.plans import shoppers
from datalathe.sources.json_files import read_json_value
from datalathe.sources.tables import read_table, table_path


def validate_tables(
    spark: SparkSession, out: Output, *, data_dir: str, declaration: str
) -> Report:
    """Validate the foreign key relationships between the Parquet tables in a directory.

    ``declaration`` is a JSON file containing a list of objects with the keys parent, parent_key, child and child_key.
    """
    relationships = [
        Relationship(**spec) for spec in read_json_value(spark, declaration)
    ]
    table_names = {name for rel in relationships for name in (rel.parent, rel.child)}
    entity_set = EntitySet(
        {name: spark.read.parquet(table_path(data_dir, name)) for name in table_names},
        relationships,
    )
    return {
        "relationships": collect_rows(out.table("validation", entity_set.validate()))
    }


def build_shopper_features(
    spark: SparkSession, out: Output, *, order_lines: str
) -> Report:
    """Write the generated and baseline features with one row per shopper, plus the mode indicators and their names."""
    order_lines_df = read_table(spark, order_lines, "order_products")
    generated_features = shoppers.generate_feature_definitions()
    features_df = out.table(
        "features",
        shoppers.compute_shopper_features(
            order_lines_df, generated_features | shoppers.BASELINE_FEATURES
        ),
    )
    indicators_df, encoders = shoppers.encode_mode_indicators(order_lines_df)
    out.table("indicators", indicators_df)
    out.json("indicator_names", {encoder.column: encoder.names for encoder in encoders})
    return {"shoppers": features_df.count(), "features": len(features_df.columns) - 1}


def forecast_buyers(
    spark: SparkSession,
    out: Output,
    *,
    order_lines: str,
    product: str = shoppers.FORECAST_PRODUCT,
    cutoff: date = shoppers.CUTOFF_DATE,
) -> Report:
    """Predict which shoppers will buy a product in the four weeks from ``cutoff``, using a CSV file of order lines."""
    forecast = shoppers.forecast_purchases(
        read_table(spark, order_lines, "order_products"), product, cutoff
    )
    features_df = out.table("feature_matrix", forecast.matrix)
    out.json("feature_definitions", forecast.definitions)
    out.table("predictions", forecast.validation.predictions)
    return {
        "label_counts": dict(sorted(features_df.groupBy("label").count().collect())),
        "usefulness_by_fold": forecast.validation.selected,
        "mean_auc": forecast.validation.mean_auc,
    }


def recommend(
    spark: SparkSession,
    out: Output,
    *,
    order_lines: str,
    cutoff: date = shoppers.CUTOFF_DATE,
    count: int = 10,
) -> Report:
    """Recommend products that each shopper had not bought before ``cutoff``."""
    recommendations_df = shoppers.recommend_products(
        read_table(spark, order_lines, "order_products"), cutoff, count
    )
    return {"recommendations": out.table("recommendations", recommendations_df).count()}
