-- Rating histogram rendered as report lines.
WITH h AS (
  SELECT rating, count(*) AS n FROM movie_ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) GROUP BY rating
)
SELECT CAST(row_number() OVER (ORDER BY rating) AS INTEGER) AS pos,
       '(' || CASE WHEN rating = floor(rating) THEN CAST(CAST(rating AS BIGINT) AS VARCHAR)
                   ELSE CAST(rating AS VARCHAR) END || ',' || CAST(n AS VARCHAR) || ')' AS line
FROM h ORDER BY pos
