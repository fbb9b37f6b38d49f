-- One directed edge per list element.
SELECT node_id AS src, unnest(neighbors) AS dst FROM appearance_lists
