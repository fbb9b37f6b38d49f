-- Ratings and star sums per movie and UTC day.
SELECT movie_id, CAST(timezone('UTC', rated_at) AS DATE) AS day, count(*) AS n, sum(rating) AS rating_sum
FROM movie_ratings
WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) AND rated_at IS NOT NULL
GROUP BY movie_id, CAST(timezone('UTC', rated_at) AS DATE)
