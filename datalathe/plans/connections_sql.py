"""DuckDB reference SQL for the connection log queries."""

_VALID_CONNECTIONS = """(
    SELECT conn_id, ts, server_name, parts[1] AS protocol, parts[2] AS status_flag, numbers
    FROM (SELECT *, [try_cast(part AS DOUBLE) FOR part IN parts[3:]] AS numbers
          FROM (SELECT DISTINCT *,
                       [trim(part, ' ') FOR part IN string_split(translate(features, '[]', ''), ',')] AS parts
                FROM connection_log))
    WHERE len(parts) = 40 AND len([n FOR n IN numbers IF isfinite(n)]) = 38)"""


def _categories_sql(column: str) -> str:
    first_seen = f"SELECT {column} AS category, min(conn_id) AS first_id FROM {_VALID_CONNECTIONS} GROUP BY 1"
    return f"(SELECT list(category ORDER BY first_id) FROM ({first_seen}))"


CONNECTION_ONE_HOT = f"""
SELECT conn_id,
       [(c = protocol)::DOUBLE FOR c IN protocols] || [(c = status_flag)::DOUBLE FOR c IN flags] || numbers AS encoded
FROM (SELECT *, {_categories_sql("protocol")} AS protocols, {_categories_sql("status_flag")} AS flags FROM {_VALID_CONNECTIONS})
"""

CONNECTION_STANDARDIZE = f"""
WITH cells AS (SELECT conn_id, protocol, status_flag, unnest(numbers) AS v, unnest(range(38)) AS place FROM {_VALID_CONNECTIONS}),
scaled AS (
    SELECT *, if(min(v) OVER w = max(v) OVER w, 0, (v - avg(v) OVER w) / stddev_samp(v) OVER w) AS z
    FROM cells WINDOW w AS (PARTITION BY place))
SELECT conn_id, protocol, status_flag, list(z ORDER BY place) AS scaled FROM scaled GROUP BY ALL
"""

CONNECTION_STREAM_WINDOWS = f"""
SELECT server_name, window_start, count(*) AS connections, avg(sent) AS mean_sent, stddev_samp(sent) AS std_sent,
       min(sent) AS min_sent, max(sent) AS max_sent
FROM (SELECT server_name, numbers[2] AS sent,
             time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5])) AS window_start
      FROM {_VALID_CONNECTIONS} WHERE server_name IS NOT NULL)
GROUP BY 1, 2
"""
