-- Breadth-first level sizes from character 5306 and the edges leaving each level.
WITH RECURSIVE edges AS (
  SELECT node_id AS src, unnest(neighbors) AS dst FROM appearance_lists
), walk(node_id, distance) AS (
  SELECT CAST(5306 AS BIGINT), 0
  UNION
  SELECT e.dst, w.distance + 1 FROM walk w JOIN edges e ON e.src = w.node_id WHERE w.distance < 10
), dist AS (
  SELECT node_id, min(distance) AS d FROM walk GROUP BY node_id
), out_deg AS (
  SELECT src, count(*) AS n FROM edges GROUP BY src
)
SELECT CAST(d AS INTEGER) AS depth, count(*) AS frontier_size, CAST(coalesce(sum(o.n), 0) AS BIGINT) AS edges_scanned
FROM dist LEFT JOIN out_deg o ON o.src = dist.node_id
GROUP BY d ORDER BY d
