-- Usable rating rows, unchanged.
SELECT user_id, movie_id, rating, rated_at
FROM movie_ratings
WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
