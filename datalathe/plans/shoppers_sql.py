"""DuckDB SQL for the shopper feature queries."""


def mode_sql(expr: str) -> str:
    """Build a SQL aggregate for the most frequent non-null value, breaking ties by the lowest value."""
    entries = f"map_entries(histogram({expr}))"
    return f"list_min([{{'rarity': -entry.value::BIGINT, 'mode': entry.key}} FOR entry IN {entries}]).mode"


_DISTINCT_ORDER_LINES = (
    "(SELECT DISTINCT * FROM order_products WHERE user_id IS NOT NULL)"
)
_LINE_SET_FEATURES = {
    "lines": "count(*)",
    "reordered_sum": "coalesce(sum(reordered), 0)",
    "reordered_mean": "avg(reordered)",
    "products": "count(DISTINCT product_name)",
    "aisles": "count(DISTINCT aisle_id)",
    "departments": "count(DISTINCT department)",
}
_SHOPPER_FEATURES = _LINE_SET_FEATURES | {"orders": "count(DISTINCT order_id)"}
_ORDER_FEATURES = _LINE_SET_FEATURES | {
    "day": "day(min(order_time))",
    "minute": "minute(min(order_time))",
}
_AGGREGATE_FUNCTIONS = {
    "sum": "sum",
    "mean": "avg",
    "std": "stddev_samp",
    "min": "min",
    "max": "max",
    "median": "median",
}


def _long_format_sql(
    features: dict[str, str],
    group_keys: str,
    name_column: str,
    value_column: str,
    source: str,
) -> str:
    values = ", ".join(f"({expr})::DOUBLE" for expr in features.values())
    columns = f"{group_keys}, unnest({list(features)}) AS {name_column}, unnest([{values}]) AS {value_column}"
    return f"SELECT {columns} FROM {source} GROUP BY {group_keys}"


_ORDER_VALUES = _long_format_sql(
    _ORDER_FEATURES, "user_id, order_id", "base_feature", "v", _DISTINCT_ORDER_LINES
)
_STACKED_AGGREGATES = {
    primitive: f"{function}(v)" for primitive, function in _AGGREGATE_FUNCTIONS.items()
}

SHOPPER_FEATURE_SYNTHESIS = f"""
SELECT user_id, 'direct' AS primitive, base_feature, feature_value
FROM ({_long_format_sql(_SHOPPER_FEATURES, "user_id", "base_feature", "feature_value", _DISTINCT_ORDER_LINES)})
UNION ALL BY NAME {_long_format_sql(_STACKED_AGGREGATES, "user_id, base_feature", "primitive", "feature_value", f"({_ORDER_VALUES})")}
"""

SHOPPER_BASELINE_FEATURES = f"""
WITH per_order AS (
    SELECT user_id, {mode_sql("product_name")} AS product, {mode_sql("department")} AS department,
           count(DISTINCT product_name) AS products, count(DISTINCT aisle_id) AS aisles, min(order_time) AS placed
    FROM {_DISTINCT_ORDER_LINES} GROUP BY user_id, order_id)
SELECT *
FROM (SELECT user_id, {mode_sql("product_name")} AS top_product, {mode_sql("aisle_id")} AS top_aisle
      FROM {_DISTINCT_ORDER_LINES} GROUP BY 1)
JOIN (SELECT user_id, {mode_sql("product")} AS top_order_product, {mode_sql("department")} AS top_order_department,
             sum(products)::BIGINT AS sum_unique_products, stddev_samp(aisles) AS std_unique_aisles,
             median(minute(placed)) AS median_minute, ({mode_sql("day(placed)")})::INT AS top_day
      FROM per_order GROUP BY 1) USING (user_id)
"""

SHOPPER_FEATURE_INDICATORS = "\nUNION ALL\n".join(
    f"""(
    WITH modes AS (SELECT user_id, {mode_sql(column)} AS v FROM {_DISTINCT_ORDER_LINES} GROUP BY 1),
    ranks AS (SELECT v, row_number() OVER (ORDER BY count(*) DESC, v) AS r FROM modes WHERE v IS NOT NULL GROUP BY 1)
    SELECT user_id, '{column}' AS feature, v::VARCHAR AS mode_value,
           [(slot = least(r, 11))::INT FOR slot IN range(1, 12)] AS indicators
    FROM modes LEFT JOIN ranks USING (v))"""
    for column in ("product_name", "aisle_id", "department")
)
