-- Degrees of separation for the pairs (5306,14), (14,5306), (1,14), (5306,5306) and (0,1).
WITH RECURSIVE pairs(source, target) AS (
  VALUES (CAST(5306 AS BIGINT), CAST(14 AS BIGINT)), (14, 5306), (1, 14), (5306, 5306), (0, 1)
), sources AS (SELECT DISTINCT source AS s FROM pairs),
edges AS (
  SELECT node_id AS src, unnest(neighbors) AS dst FROM appearance_lists
), walk(source, node_id, distance) AS (
  SELECT s, s, 0 FROM sources
  UNION
  SELECT w.source, e.dst, w.distance + 1 FROM walk w JOIN edges e ON e.src = w.node_id WHERE w.distance < 10
), dist AS (
  SELECT source, node_id, min(distance) AS d FROM walk GROUP BY source, node_id
), found AS (
  SELECT p.source, p.target, d.d AS degrees
  FROM pairs p LEFT JOIN dist d ON d.source = p.source AND d.node_id = p.target
)
SELECT f.source, f.target, CAST(f.degrees AS INTEGER) AS degrees,
       CAST(CASE WHEN f.degrees IS NULL OR f.degrees = 0 THEN 0
            ELSE (SELECT count(*) FROM edges e JOIN dist u ON u.source = f.source AND u.node_id = e.src
                  WHERE e.dst = f.target AND u.d = f.degrees - 1) END AS BIGINT) AS hit_edges
FROM found f
