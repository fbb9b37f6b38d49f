-- Characters in the graph without a usable name line.
WITH names AS (
  SELECT regexp_replace(substr(line, 1, q - 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS id_text,
         substr(line, q + 1) AS after, q
  FROM (SELECT line, strpos(line, '"') AS q FROM character_name_lines)
), named AS (
  SELECT CAST(id_text AS BIGINT) AS node_id,
         regexp_replace(regexp_extract(after, '^([^"]*)', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name
  FROM names
  WHERE q > 0 AND regexp_matches(after, '[^"]')
    AND regexp_full_match(id_text, '[+-]?[0-9]+') AND try_cast(id_text AS BIGINT) IS NOT NULL
), present AS (
  SELECT node_id FROM appearance_lists
  UNION
  SELECT unnest(neighbors) AS node_id FROM appearance_lists
), out_deg AS (
  SELECT node_id, CAST(sum(len(neighbors)) AS BIGINT) AS degree FROM appearance_lists GROUP BY node_id
), in_deg AS (
  SELECT dst AS node_id, count(*) AS in_entries
  FROM (SELECT unnest(neighbors) AS dst FROM appearance_lists) GROUP BY dst
)
SELECT p.node_id, coalesce(o.degree, 0) AS degree, coalesce(i.in_entries, 0) AS in_entries
FROM present p
LEFT JOIN out_deg o ON o.node_id = p.node_id
LEFT JOIN in_deg i ON i.node_id = p.node_id
WHERE p.node_id NOT IN (SELECT node_id FROM named)
