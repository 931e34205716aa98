"""DuckDB SQL for the property tax roll queries."""

_NUMERIC_COLUMNS = [
    "current_land_value",
    "current_improvement_value",
    "previous_land_value",
    "previous_improvement_value",
    "year_built",
    "big_improvement_year",
    "floor_area",
    "lot_area",
    "conveyance_price",
]
_CATEGORY_COLUMNS = [
    "legal_type",
    "zoning_district",
    "street_name",
    "property_postal_code",
]
_STRING_COLUMNS = [*_CATEGORY_COLUMNS, "narrative_legal"]
_PRICE = "(current_land_value + current_improvement_value)"
_MISSING_PREDICATES = {
    **{
        name: f"({name} IS NULL OR isnan({name}))"
        for name in ["folio_id", *_NUMERIC_COLUMNS]
    },
    **{name: f"({name} IS NULL)" for name in _STRING_COLUMNS},
}


def _unpivot_sql(columns: list[str], value_template: str) -> str:
    selects = (
        f"SELECT '{name}' AS column_name, {value_template.format(name)} AS v FROM property_tax"
        for name in columns
    )
    return f"({' UNION ALL '.join(selects)})"


_UNPIVOTED_NUMERIC_VALUES = _unpivot_sql(
    _NUMERIC_COLUMNS, "if(isnan({0}), NULL, {0}::DOUBLE)"
)

_HOUSES = f"""(
    SELECT year_built, {_PRICE} AS price FROM property_tax
    WHERE starts_with(property_postal_code, 'V6A') AND year_built >= 1900 AND {_PRICE} IS NOT NULL)"""

PROPERTY_DESCRIBE = f"""
SELECT column_name, count(v) AS n, avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM {_UNPIVOTED_NUMERIC_VALUES} GROUP BY 1
"""

PROPERTY_OVERVIEW_REPORT = f"""
WITH numbers AS (
    SELECT *, min(v) OVER w AS low, max(v) OVER w AS high FROM {_UNPIVOTED_NUMERIC_VALUES} WINDOW w AS (PARTITION BY column_name)),
texts AS {_unpivot_sql(_STRING_COLUMNS, "{}")},
ranked AS (
    SELECT column_name, v, count(*) AS n, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, v) AS r
    FROM texts WHERE v IS NOT NULL GROUP BY 1, 2)
SELECT column_name, 'missing' AS kind, 0 AS slot, NULL::VARCHAR AS label, count(*) - count(v) AS frequency
FROM numbers GROUP BY 1
UNION ALL SELECT column_name, 'missing', 0, NULL, count(*) - count(v) FROM texts GROUP BY 1
UNION ALL SELECT column_name, 'bin', if(v = low, 1, ceil(50 * (v - low) / (high - low)))::INT, NULL, count(*)
FROM numbers WHERE v IS NOT NULL GROUP BY 1, 3
UNION ALL SELECT column_name, 'value', r::INT, v, n FROM ranked WHERE r <= 10
UNION ALL SELECT column_name, 'other', 0, NULL, sum(n)::BIGINT FROM ranked WHERE r > 10 GROUP BY 1
"""

PROPERTY_MISSING_VALUES = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, count(*) FILTER ({is_missing}) AS missing,
           100 * avg({is_missing}::INT) AS missing_pct,
           avg({_PRICE}) FILTER (NOT {is_missing}) AS mean_price_kept,
           avg({_PRICE}) FILTER ({is_missing}) AS mean_price_dropped
    FROM property_tax""" for name, is_missing in _MISSING_PREDICATES.items()
)

PROPERTY_MISSING_PATTERNS = f"""
SELECT concat_ws(',', {", ".join(f"if({_MISSING_PREDICATES[name]}, '{name}', NULL)" for name in sorted(_MISSING_PREDICATES))})
           AS missing_columns,
       count(*) AS row_count, count(*) / (SELECT count(*) FROM property_tax) AS row_share
FROM property_tax GROUP BY 1
"""

PROPERTY_MISSING_CORRELATION = f"""
WITH gaps AS MATERIALIZED (
    SELECT row_no, unnest({list(_MISSING_PREDICATES)}) AS name, unnest([{", ".join(_MISSING_PREDICATES.values())}])::INT AS gap
    FROM (SELECT *, row_number() OVER () AS row_no FROM property_tax))
SELECT a.name AS column_a, b.name AS column_b, sum(a.gap * b.gap)::BIGINT AS both_missing,
       corr(a.gap, b.gap) AS correlation
FROM gaps AS a JOIN gaps AS b ON a.row_no = b.row_no AND a.name < b.name
GROUP BY 1, 2 HAVING min(a.gap) < max(a.gap) AND min(b.gap) < max(b.gap)
"""

PROPERTY_MISSING_SPECTRUM = f"""
SELECT if(folio_id = low, 1, ceil(20 * (folio_id - low) / (high - low)))::INT AS bin, count(*) AS row_count,
       unnest({[*_NUMERIC_COLUMNS, *_STRING_COLUMNS]}) AS column_name,
       unnest([{", ".join(f"avg({_MISSING_PREDICATES[name]}::INT)" for name in [*_NUMERIC_COLUMNS, *_STRING_COLUMNS])}]) AS missing_share
FROM (SELECT *, min(folio_id) OVER () AS low, max(folio_id) OVER () AS high FROM property_tax) GROUP BY 1
"""

PROPERTY_PRICE_DISTRIBUTION = f"""
WITH prices AS (SELECT {_PRICE} AS p FROM property_tax WHERE {_PRICE} IS NOT NULL),
centred AS (
    SELECT p, p - avg(p) OVER () AS d, quantile_cont(p, 0.25) OVER () AS q1, quantile_cont(p, 0.75) OVER () AS q3
    FROM prices),
fenced AS (SELECT *, p BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside FROM centred)
SELECT count(*) AS n, avg(d ^ 3) / nullif(avg(d ^ 2), 0) ^ 1.5 AS price_skewness,
       avg(d ^ 4) / nullif(avg(d ^ 2), 0) ^ 2 - 3 AS excess_kurtosis,
       quantile_cont(p, 0.05) AS p05, quantile_cont(p, 0.25) AS p25, quantile_cont(p, 0.5) AS p50,
       quantile_cont(p, 0.75) AS p75, quantile_cont(p, 0.95) AS p95, min(p) FILTER (inside) AS whisker_low,
       max(p) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM fenced
"""

PROPERTY_PRICE_HISTOGRAM = f"""
WITH logs AS (SELECT log10({_PRICE}) AS v FROM property_tax WHERE {_PRICE} > 0),
ranged AS (SELECT v, min(v) OVER () AS low, max(v) OVER () AS high FROM logs),
binned AS (SELECT *, if(v = low, 1, least(50, ceil(50 * (v - low) / (high - low))))::INT AS bin FROM ranged)
SELECT bin, low + (high - low) * (bin - 1) / 50 AS bin_low, low + (high - low) * bin / 50 AS bin_high,
       count(*) AS frequency, log10(count(*)) AS log_frequency
FROM binned GROUP BY bin, low, high
"""

PROPERTY_CATEGORY_PROFILE = f"""
SELECT column_name, v AS category, count(*) AS frequency,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS value_share,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, v) AS value_rank,
       length(v)::INT AS value_length
FROM {_unpivot_sql(_CATEGORY_COLUMNS, "{}")} WHERE v IS NOT NULL GROUP BY column_name, v
"""

CONSTRUCTION_BY_YEAR = """
SELECT *, year_rank <= 20 AS in_top_20, properties > 2000 AS over_2000
FROM (SELECT year_built, count(*) AS properties,
             row_number() OVER (ORDER BY count(*) DESC, year_built)::INT AS year_rank
      FROM property_tax WHERE year_built BETWEEN 1900 AND 2021 GROUP BY 1)
"""

PRICE_PERCENTILES_BY_YEAR = f"""
SELECT year_built, count(*) AS houses, quantile_cont(price, 0.25) / 1e6 AS p25, quantile_cont(price, 0.5) / 1e6 AS p50,
       quantile_cont(price, 0.75) / 1e6 AS p75
FROM {_HOUSES} GROUP BY 1
"""

PRICE_YEAR_CORRELATION = "\nUNION ALL\n".join(
    f"""SELECT {level} AS percentile_level, count(*) AS year_count, nullif(corr(year_built, p), 'NaN') AS pearson,
           nullif(corr(year_rank, price_rank), 'NaN') AS spearman
    FROM (SELECT year_built, p{level} AS p, rank() OVER (ORDER BY year_built) AS year_rank,
                 rank() OVER (ORDER BY p{level}) + (count(*) OVER (PARTITION BY p{level}) - 1) / 2 AS price_rank
          FROM ({PRICE_PERCENTILES_BY_YEAR}))"""
    for level in (25, 50, 75)
)

PRICE_YEAR_HEXBIN = f"""
WITH ranged AS (
    SELECT *, row_number() OVER () AS house, min(year_built) OVER () AS x0, min(price) OVER () AS y0,
           max(year_built) OVER () - min(year_built) OVER () AS dx, max(price) OVER () - min(price) OVER () AS dy
    FROM {_HOUSES}),
scaled AS (
    SELECT *, if(dx = 0, 0, 20 * (year_built - x0) / dx) AS u, if(dy = 0, 0, 11 * (price - y0) / dy) AS v FROM ranged),
across AS (SELECT *, unnest(range(42)) AS i FROM scaled),
centres AS (SELECT *, unnest(range(i % 2, 24, 2)) AS j FROM across WHERE abs(u - i / 2) <= 1),
nearest AS (
    SELECT * FROM centres
    QUALIFY row_number() OVER (PARTITION BY house ORDER BY round((u - i / 2) ^ 2 + 3 * (v - j / 2) ^ 2, 11), i, j) = 1)
SELECT i::INT AS hex_x, j::INT AS hex_y, x0 + dx * i / 40 AS centre_year, (y0 + dy * j / 22) / 1e6 AS centre_price,
       count(*) AS houses
FROM nearest GROUP BY ALL
"""

CONVEYANCE_PRICE_RELATIONS = """
SELECT area_bin, year_bin, count(*) AS sold, avg(floor_area) AS mean_area, avg(year_built) AS mean_year,
       avg(conveyance_price) AS mean_price, quantile_cont(conveyance_price, 0.5) AS median_price
FROM (SELECT *, (1 + 10 * (rank() OVER (ORDER BY floor_area) - 1) // count(*) OVER ())::INT AS area_bin,
             (1 + 10 * (rank() OVER (ORDER BY year_built) - 1) // count(*) OVER ())::INT AS year_bin
      FROM property_tax WHERE conveyance_price IS NOT NULL AND isfinite(floor_area) AND year_built IS NOT NULL)
GROUP BY 1, 2
"""
