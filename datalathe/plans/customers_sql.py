"""DuckDB reference SQL for the customer queries."""

from datalathe.plans.shoppers_sql import mode_sql

ENTITY_SET_VALIDATION = "\nUNION ALL\n".join(
    f"""SELECT *, repeated_parent_keys = 0 AND orphan_children = 0 AS is_valid FROM (
    SELECT '{parent}' AS parent_table, '{child}' AS child_table, (SELECT count(*) FROM {parent}) AS parent_rows,
           (SELECT count(*) FROM {child}) AS child_rows,
           (SELECT count({primary_key}) FROM (SELECT {primary_key} FROM {parent} GROUP BY 1 HAVING count(*) > 1))
               AS repeated_parent_keys,
           (SELECT count(*) FROM {child} WHERE {foreign_key} IS NULL) AS null_child_keys,
           (SELECT count({foreign_key}) FROM {child} ANTI JOIN {parent} ON {foreign_key} = {primary_key}) AS orphan_children,
           (SELECT count(*) FROM {parent} ANTI JOIN {child} ON {foreign_key} = {primary_key}) AS childless_parents)"""
    for parent, primary_key, child, foreign_key in [
        ("customer", "c_custkey", "orders", "o_custkey"),
        ("orders", "o_orderkey", "lineitem", "l_orderkey"),
        ("part", "p_partkey", "lineitem", "l_partkey"),
    ]
)

CUSTOMER_FEATURE_SYNTHESIS = f"""
WITH per_order AS (
    SELECT o_custkey, day(o_orderdate) AS placed, count(l_orderkey) AS lines, count(DISTINCT l_partkey) AS parts,
           count(DISTINCT p_brand) AS brands, {mode_sql("p_brand")} AS brand
    FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey LEFT JOIN part ON p_partkey = l_partkey
    GROUP BY o_orderkey, o_custkey, o_orderdate)
SELECT c_custkey, count(lines) AS order_count, coalesce(sum(lines), 0)::BIGINT AS line_count,
       coalesce(sum(parts), 0)::BIGINT AS sum_unique_parts, stddev_samp(brands) AS std_unique_brands,
       median(lines) AS median_lines, {mode_sql("brand")} AS top_order_brand, ({mode_sql("placed")})::INT AS top_day
FROM customer LEFT JOIN per_order ON o_custkey = c_custkey GROUP BY 1
"""
