"""DuckDB equivalents of the clusterings expressible in SQL. They use brute force, so only suit small tables."""

NEAREST_QUADRANT = """
SELECT tract_id, (list_position(squares, list_min(squares)) - 1)::INT AS cluster, sqrt(list_min(squares)) AS distance
FROM (
    SELECT tract_id, CASE WHEN isfinite(x) AND isfinite(y) THEN [
        (x - c[1]) * (x - c[1]) + (y - c[2]) * (y - c[2])
        FOR c IN [[-3000, 3000], [3000, 3000], [-3000, -3000], [3000, -3000]]
    ] END AS squares
    FROM house_tracts
)
"""

DENSITY_CLUSTERS = """
WITH RECURSIVE points AS (
    SELECT tract_id AS id, x, y FROM house_tracts WHERE isfinite(x) AND isfinite(y)
), near AS (
    SELECT p.id AS a, q.id AS b FROM points p JOIN points q ON q.x BETWEEN p.x - 1 AND p.x + 1
    WHERE sqrt((p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y)) <= 0.5
), cores AS (
    SELECT a AS id FROM near GROUP BY a HAVING count(*) >= 4
), links AS (
    SELECT a, b FROM near WHERE a IN (FROM cores) AND b IN (FROM cores)
), reached AS (
    SELECT a AS id, a AS origin FROM links GROUP BY a HAVING min(b) = a
    UNION SELECT b, origin FROM reached JOIN links ON a = id WHERE origin < b
), labels AS (
    SELECT a AS id, min(origin) AS cluster_id FROM near JOIN reached ON reached.id = b GROUP BY a
)
SELECT id AS tract_id,
    CASE WHEN id IN (FROM cores) THEN 'core' WHEN cluster_id IS NULL THEN 'noise' ELSE 'border' END AS role,
    coalesce(cluster_id, -1) AS cluster_id
FROM points LEFT JOIN labels USING (id)
"""
