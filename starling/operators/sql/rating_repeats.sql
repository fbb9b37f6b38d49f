-- Users who rated one movie more than once.
SELECT user_id, movie_id, count(*) AS n_rows, count(DISTINCT rating) AS n_values,
       min(rated_at) AS first_at, max(rated_at) AS last_at
FROM movie_ratings
WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
GROUP BY user_id, movie_id
HAVING count(*) >= 2
