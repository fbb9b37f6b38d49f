-- Character ids whose usable name lines disagree.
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
)
SELECT node_id, count(*) AS n_lines, count(DISTINCT name) AS n_names
FROM named GROUP BY node_id HAVING count(DISTINCT name) >= 2
