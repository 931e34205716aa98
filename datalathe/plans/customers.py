"""Relationship validation and feature synthesis for the wholesale customer, order, line item and part tables."""

from pyspark.sql import DataFrame, SparkSession

from datalathe.operators.entity_sets import EntitySet, Relationship
from datalathe.operators.synthesis import (
    Aggregate,
    Attribute,
    Inherited,
    Transform,
    feature_matrix,
)
from datalathe.sources.tables import load_table

RELATIONSHIPS = [
    Relationship("customer", ["c_custkey"], "orders", ["o_custkey"]),
    Relationship("orders", ["o_orderkey"], "lineitem", ["l_orderkey"]),
    Relationship("part", ["p_partkey"], "lineitem", ["l_partkey"]),
]
BRAND = Inherited("part", Attribute("p_brand"))
ORDER_LINES = Aggregate("count", "lineitem")
CUSTOMER_FEATURES = {
    "order_count": Aggregate("count", "orders"),
    "line_count": Aggregate("total", "orders", ORDER_LINES),
    "sum_unique_parts": Aggregate(
        "total", "orders", Aggregate("num_unique", "lineitem", Attribute("l_partkey"))
    ),
    "std_unique_brands": Aggregate(
        "std", "orders", Aggregate("num_unique", "lineitem", BRAND)
    ),
    "median_lines": Aggregate("median", "orders", ORDER_LINES),
    "top_order_brand": Aggregate(
        "mode", "orders", Aggregate("mode", "lineitem", BRAND)
    ),
    "top_day": Aggregate("mode", "orders", Transform("day", Attribute("o_orderdate"))),
}


def entity_set_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate parent keys, orphaned child rows and childless parents in each declared relationship."""
    return _load_entity_set(spark, data_dir).validate()


def customer_feature_synthesis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up parts, line items and orders into per-customer features, including customers with no orders."""
    matrix = feature_matrix(
        _load_entity_set(spark, data_dir),
        "customer",
        ["c_custkey"],
        CUSTOMER_FEATURES.values(),
    )
    return matrix.toDF("c_custkey", *CUSTOMER_FEATURES)


def _load_entity_set(spark: SparkSession, data_dir: str) -> EntitySet:
    table_names = {
        name
        for relationship in RELATIONSHIPS
        for name in (relationship.parent, relationship.child)
    }
    return EntitySet(
        {name: load_table(spark, data_dir, name) for name in table_names}, RELATIONSHIPS
    )
