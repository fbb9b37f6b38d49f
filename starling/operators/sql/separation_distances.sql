-- Hop distance from character 5306 to every character within 10 hops.
WITH RECURSIVE edges AS (
  SELECT node_id AS src, unnest(neighbors) AS dst FROM appearance_lists
), walk(node_id, distance) AS (
  SELECT CAST(5306 AS BIGINT), 0
  UNION
  SELECT e.dst, w.distance + 1 FROM walk w JOIN edges e ON e.src = w.node_id WHERE w.distance < 10
), dist AS (
  SELECT node_id, min(distance) AS d FROM walk GROUP BY node_id
)
SELECT node_id, CAST(d AS INTEGER) AS distance FROM dist
