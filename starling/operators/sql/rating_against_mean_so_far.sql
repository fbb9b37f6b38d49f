-- Every usable rating with the number and mean of the movie's strictly earlier ratings.
WITH valid AS (
  SELECT user_id, movie_id, rated_at, rating FROM movie_ratings
  WHERE movie_id IS NOT NULL AND rated_at IS NOT NULL AND isfinite(rating)),
moments AS (SELECT movie_id, rated_at, count(*) AS n, sum(rating) AS stars FROM valid GROUP BY ALL),
so_far AS (
  SELECT movie_id, rated_at,
    coalesce(sum(n) OVER earlier, 0)::BIGINT AS n_before, sum(stars) OVER earlier AS stars
  FROM moments WINDOW earlier AS (
    PARTITION BY movie_id ORDER BY rated_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT user_id, movie_id, rated_at, rating, n_before,
  CASE WHEN n_before > 0 THEN stars / n_before END AS mean_before
FROM valid JOIN so_far USING (movie_id, rated_at)
