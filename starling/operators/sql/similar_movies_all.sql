-- Each movie's ten best neighbours with score above 0.97 and strength above 50.
WITH r AS (
  SELECT user_id, movie_id, rating FROM movie_ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
), sums AS (
  SELECT a.movie_id AS movie_a, b.movie_id AS movie_b,
         sum(a.rating * b.rating) AS sxy, sum(a.rating * a.rating) AS sxx, sum(b.rating * b.rating) AS syy,
         count(*) AS strength
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
  GROUP BY a.movie_id, b.movie_id
), pairs AS (
  SELECT movie_a, movie_b,
         CASE WHEN sqrt(sxx) * sqrt(syy) = 0 THEN 0.0 ELSE sxy / (sqrt(sxx) * sqrt(syy)) END AS score, strength
  FROM sums
), good AS (
  SELECT * FROM pairs WHERE score > 0.97 AND strength > 50
), sides AS (
  SELECT movie_a AS movie_id, movie_b AS neighbor_id, score, strength FROM good
  UNION ALL
  SELECT movie_b, movie_a, score, strength FROM good
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, strength DESC, neighbor_id) AS INTEGER) AS rank
  FROM sides
)
SELECT movie_id, neighbor_id, score, strength, rank FROM ranked WHERE rank <= 10
