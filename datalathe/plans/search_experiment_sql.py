"""DuckDB SQL for the search experiment queries."""

_PARTICIPANTS = """(
    SELECT doc ->> 'search_ui' AS search_ui,
           if(json_type(doc, '$.is_instructor') = 'BOOLEAN', (doc ->> 'is_instructor') = 'true', NULL) AS is_instructor,
           if(json_type(doc, '$.search_count') LIKE '%BIGINT', try_cast(doc ->> 'search_count' AS BIGINT), NULL) AS v
    FROM (SELECT if(json_valid(json_line), json_line, 'null') AS doc FROM search_log)
    WHERE (doc ->> 'search_ui') IN ('A', 'B'))"""

SEARCH_INDEPENDENCE_TEST = f"""
WITH lines AS (SELECT * FROM {_PARTICIPANTS} WHERE is_instructor IS NOT NULL),
combinations AS (
    SELECT is_instructor, unnest((SELECT list(DISTINCT search_ui) FROM lines)) AS search_ui
    FROM (SELECT DISTINCT is_instructor FROM lines)),
counted AS (
    SELECT is_instructor, search_ui, count(lines.search_ui) AS observed
    FROM combinations LEFT JOIN lines USING (is_instructor, search_ui) GROUP BY 1, 2),
cells AS (
    SELECT *, sum(observed) OVER (PARTITION BY is_instructor) * sum(observed) OVER (PARTITION BY search_ui)
              / sum(observed) OVER () AS expected
    FROM counted)
SELECT *, sum((observed - expected) ^ 2 / expected) OVER () AS chi_squared,
       2 * sum(observed * ln(greatest(observed, 1) / expected)) OVER () AS g_statistic,
       ((count(DISTINCT is_instructor) OVER () - 1) * (count(DISTINCT search_ui) OVER () - 1))::INT AS dof
FROM cells
"""

SEARCH_TWO_SAMPLE_TESTS = f"""
WITH ranked AS (
    SELECT v, search_ui = 'B' AS b, rank() OVER (ORDER BY v) + (count(*) OVER (PARTITION BY v) - 1) / 2 AS r
    FROM {_PARTICIPANTS} WHERE v IS NOT NULL),
sums AS (
    SELECT count(*) FILTER (NOT b) AS n_a, count(*) FILTER (b) AS n_b,
           avg(v) FILTER (b) - avg(v) FILTER (NOT b) AS lead,
           n_a * var_pop(v) FILTER (NOT b) + n_b * var_pop(v) FILTER (b) AS squares,
           coalesce(sum(r) FILTER (b), 0) - n_b * (n_b + 1) / 2 AS u, var_samp(r) AS rank_variance
    FROM ranked)
SELECT n_a, n_b, lead / sqrt(nullif(squares, 0) / (n_a + n_b - 2) * (1 / n_a + 1 / n_b)) AS t_statistic,
       n_a + n_b - 2 AS dof, u AS u_statistic,
       (u - n_a * n_b / 2) / sqrt(nullif(n_a * n_b * rank_variance, 0) / (n_a + n_b)) AS u_z
FROM sums
"""
