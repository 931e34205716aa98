"""DuckDB SQL for the network queries with exact, deterministic results."""

NETWORK_SIMPLIFY = """
SELECT network, least(src, dst) AS low_vertex, greatest(src, dst) AS high_vertex, count(*) AS source_rows
FROM network_edges WHERE src <> dst GROUP BY ALL
"""

_ARCS = """(
    SELECT network, src AS vertex, dst AS neighbor FROM network_edges WHERE src <> dst
    UNION SELECT network, dst, src FROM network_edges WHERE src <> dst)"""

POWER_GRID_HUBS = f"""
SELECT vertex, count(*) AS degree FROM {_ARCS} WHERE network = 'power' GROUP BY 1 HAVING degree > 10
"""

NETWORK_COMPONENTS = f"""
WITH RECURSIVE arcs AS {_ARCS},
reach(network, vertex, origin) AS (
    SELECT network, vertex, vertex FROM arcs GROUP BY 1, 2 HAVING vertex < min(neighbor)
    UNION SELECT network, neighbor, origin FROM reach JOIN arcs USING (network, vertex) WHERE neighbor > origin),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY network, component) AS component_size
    FROM (SELECT network, vertex, min(origin) AS component FROM reach GROUP BY 1, 2))
SELECT *, rank() OVER (PARTITION BY network ORDER BY component_size DESC, component) = 1 AS in_largest FROM sized
"""
