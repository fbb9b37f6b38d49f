-- Valid rating rows per movie.
SELECT movie_id, count(*) AS n
FROM movie_ratings
WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
GROUP BY movie_id
