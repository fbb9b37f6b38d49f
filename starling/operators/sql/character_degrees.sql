-- Total list length per node with a row of its own.
SELECT node_id, CAST(sum(len(neighbors)) AS BIGINT) AS degree
FROM appearance_lists GROUP BY node_id
