-- Valid rating rows per distinct rating value, ascending.
SELECT rating, count(*) AS n
FROM movie_ratings
WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
GROUP BY rating
ORDER BY rating
