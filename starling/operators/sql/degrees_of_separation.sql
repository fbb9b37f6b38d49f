-- Fewest hops from 5306 to 14 within 10, and the edges into 14 from the level before.
WITH RECURSIVE edges AS (
  SELECT node_id AS src, unnest(neighbors) AS dst FROM appearance_lists
), walk(node_id, distance) AS (
  SELECT CAST(5306 AS BIGINT), 0
  UNION
  SELECT e.dst, w.distance + 1 FROM walk w JOIN edges e ON e.src = w.node_id WHERE w.distance < 10
), dist AS (
  SELECT node_id, min(distance) AS d FROM walk GROUP BY node_id
), hit AS (
  SELECT (SELECT d FROM dist WHERE node_id = 14) AS degrees
)
SELECT CAST(5306 AS BIGINT) AS source, CAST(14 AS BIGINT) AS target, CAST(hit.degrees AS INTEGER) AS degrees,
       CAST(CASE WHEN hit.degrees IS NULL OR hit.degrees = 0 THEN 0
            ELSE (SELECT count(*) FROM edges e JOIN dist u ON u.node_id = e.src
                  WHERE e.dst = 14 AND u.d = hit.degrees - 1) END AS BIGINT) AS hit_edges
FROM hit
