-- Number of nodes per degree.
SELECT degree, count(*) AS n_nodes
FROM (SELECT node_id, CAST(sum(len(neighbors)) AS BIGINT) AS degree FROM appearance_lists GROUP BY node_id)
GROUP BY degree
