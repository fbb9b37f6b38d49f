-- Catalog lines that do not parse, with the reason.
WITH lines AS (
  SELECT line, CAST(line AS VARCHAR) AS text FROM movie_lines
), fields AS (
  SELECT line, split_part(text, '|', 1) AS f0, strpos(text, '|') > 0 AS has_title,
         CASE WHEN strpos(text, '|') > 0 THEN split_part(text, '|', 2) END AS title_text
  FROM lines
), parsed AS (
  SELECT line, title_text,
         CASE WHEN regexp_full_match(f0, '[0-9]+') THEN try_cast(f0 AS BIGINT) END AS movie_id, has_title
  FROM fields
)
SELECT line, CASE WHEN movie_id IS NULL THEN 'bad_id' ELSE 'no_title' END AS reason
FROM parsed WHERE movie_id IS NULL OR NOT has_title
