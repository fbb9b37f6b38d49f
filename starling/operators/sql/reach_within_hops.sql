-- Characters within 10 hops of each of the sources 5306, 14 and 1.
WITH RECURSIVE sources(s) AS (VALUES (CAST(5306 AS BIGINT)), (CAST(14 AS BIGINT)), (CAST(1 AS BIGINT))),
edges AS (
  SELECT node_id AS src, unnest(neighbors) AS dst FROM appearance_lists
), walk(source, node_id, distance) AS (
  SELECT s, s, 0 FROM sources
  UNION
  SELECT w.source, e.dst, w.distance + 1 FROM walk w JOIN edges e ON e.src = w.node_id WHERE w.distance < 10
), dist AS (
  SELECT source, node_id, min(distance) AS d FROM walk GROUP BY source, node_id
)
SELECT source, count(*) AS reached, CAST(max(d) AS INTEGER) AS max_distance
FROM dist GROUP BY source
