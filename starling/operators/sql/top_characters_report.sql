-- The ten most connected named characters rendered as report lines.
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
), degrees AS (
  SELECT node_id, CAST(sum(len(neighbors)) AS BIGINT) AS degree FROM appearance_lists GROUP BY node_id
), top AS (
  SELECT d.node_id, n.name, d.degree
  FROM degrees d JOIN named n ON n.node_id = d.node_id
  ORDER BY d.degree DESC, d.node_id, n.name
  LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY degree DESC, node_id, name) AS INTEGER) AS pos,
       'Hero: ' || name || ', Rating: ' || CAST(degree AS VARCHAR) AS line
FROM top ORDER BY pos
