-- Movie ids whose valid catalog lines carry different titles (titles compared byte for byte).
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
SELECT movie_id, count(*) AS n_lines, count(DISTINCT title_text) AS n_titles
FROM parsed WHERE movie_id IS NOT NULL AND has_title
GROUP BY movie_id HAVING count(DISTINCT title_text) >= 2
