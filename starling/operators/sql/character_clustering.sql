-- Links, triangles and clustering coefficient of every character.
WITH listed AS (SELECT node_id AS a, unnest(neighbors) AS b FROM appearance_lists),
links AS (
  SELECT a, b FROM listed WHERE a <> b AND b IS NOT NULL
  UNION SELECT b, a FROM listed WHERE a <> b AND b IS NOT NULL),
nodes AS (SELECT node_id FROM appearance_lists UNION SELECT b FROM listed WHERE b IS NOT NULL),
counts AS (SELECT a, count(*) AS links FROM links GROUP BY a),
closed AS (
  SELECT x.a, count(*) AS triangles
  FROM links x JOIN links y ON x.a = y.a AND x.b < y.b JOIN links z ON z.a = x.b AND z.b = y.b
  GROUP BY x.a)
SELECT n.node_id, coalesce(c.links, 0)::BIGINT AS links, coalesce(t.triangles, 0)::BIGINT AS triangles,
  CASE WHEN coalesce(c.links, 0) < 2 THEN 0.0::DOUBLE
       ELSE coalesce(t.triangles, 0) / (c.links * (c.links - 1) / 2.0)::DOUBLE END AS coefficient
FROM nodes n LEFT JOIN counts c ON c.a = n.node_id LEFT JOIN closed t ON t.a = n.node_id
