"""DuckDB SQL for the geocoding queries."""

from datalathe.plans.geocoding import POSTAL_LAYOUT
from datalathe.sources.fixed_width import Field


def _parse_field_sql(field: Field) -> str:
    text = f"nullif(trim(substr(line, {field.position}, {field.size}), ' '), '')"
    number = f"try_cast({text} AS DOUBLE)"
    return f"{f'if(isfinite({number}), {number}, NULL)' if field.is_number else text} AS {field.name}"


def _bin(axis: str) -> str:
    low = f"min({axis}) OVER ()"
    high = f"max({axis}) OVER ()"
    return f"if({axis} = {low}, 1, least(30, ceil(30 * ({axis} - {low}) / ({high} - {low}))))::INT AS {axis}_bin"


POSTAL_FILE_PARSE = f"""
SELECT line_no, {", ".join(map(_parse_field_sql, POSTAL_LAYOUT))}
FROM (SELECT line_no,
             array_to_string([chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(record_bytes), '..')], '')
                 AS line
      FROM postal_lines WHERE octet_length(record_bytes) > 0)
"""

POSTAL_CODE_LOCATIONS = f"""
SELECT postal_code, count(*) AS line_count, avg(lat) AS lat, avg(lon) AS lon,
       first(csd_name ORDER BY line_no) FILTER (csd_name IS NOT NULL) AS csd_name
FROM ({POSTAL_FILE_PARSE}) WHERE postal_code IS NOT NULL GROUP BY 1
"""

_LOCATED_ROLL = f"""
property_tax LEFT JOIN ({POSTAL_CODE_LOCATIONS}) AS locations
ON replace(property_postal_code, ' ', '') = locations.postal_code"""

CONVEYANCE_GEOCODE = f"""
SELECT folio_id, conveyance_price, replace(property_postal_code, ' ', '') AS postal_code, lat, lon, csd_name,
       line_count IS NOT NULL AS matched
FROM {_LOCATED_ROLL} WHERE conveyance_price IS NOT NULL
"""

CITY_CONVEYANCE_POINTS = f"""
SELECT lon, lat, conveyance_price FROM ({CONVEYANCE_GEOCODE})
WHERE csd_name = 'Port Averly' AND lat IS NOT NULL AND lon IS NOT NULL
"""

CITY_CONVEYANCE_MAP = f"""
WITH cells AS (
    SELECT lon_bin, lat_bin, avg(conveyance_price) AS price
    FROM (SELECT conveyance_price, {_bin("lon")}, {_bin("lat")} FROM ({CITY_CONVEYANCE_POINTS})) GROUP BY ALL),
grid AS (
    SELECT (n // 30 + 1)::INT AS lat_bin, n % 30 + 1 AS lon_bin FROM range(900) AS t(n) WHERE EXISTS (FROM cells))
SELECT 31 - lat_bin AS row_no, lat_bin, list(price ORDER BY lon_bin) AS mean_prices
FROM grid LEFT JOIN cells USING (lat_bin, lon_bin) GROUP BY lat_bin
"""

PROPERTY_LATITUDE_SPREAD = f"""
SELECT count(lat) AS n, min(lat) AS min_lat, quantile_cont(lat, 0.5) AS p50, quantile_cont(lat, 0.9) AS p90,
       quantile_cont(lat, 0.95) AS p95, quantile_cont(lat, 0.99) AS p99, max(lat) AS max_lat
FROM {_LOCATED_ROLL}
"""

PROPERTY_PRICE_HEATMAP = f"""
SELECT lon_bin, lat_bin, count(*) AS properties, avg(price) AS mean_price,
       CASE WHEN avg(price) > 0 THEN log10(avg(price)) END AS log_price
FROM (SELECT current_land_value + current_improvement_value AS price, {_bin("lon")}, {_bin("lat")}
      FROM {_LOCATED_ROLL} WHERE lat <= 48.5 AND lon IS NOT NULL)
GROUP BY 1, 2
"""
