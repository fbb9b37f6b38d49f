-- Co-rater cosine per movie pair over each user's latest 100 valid ratings.
WITH ranked AS (
  SELECT user_id, movie_id, rating,
         row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, movie_id, rating) AS rn
  FROM movie_ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) AND rated_at IS NOT NULL
), r AS (SELECT user_id, movie_id, rating FROM ranked WHERE rn <= 100),
sums AS (
  SELECT a.movie_id AS movie_a, b.movie_id AS movie_b,
         sum(a.rating * b.rating) AS sxy, sum(a.rating * a.rating) AS sxx, sum(b.rating * b.rating) AS syy,
         count(*) AS strength
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
  GROUP BY a.movie_id, b.movie_id
)
SELECT movie_a, movie_b,
       CASE WHEN sqrt(sxx) * sqrt(syy) = 0 THEN 0.0 ELSE sxy / (sqrt(sxx) * sqrt(syy)) END AS score,
       strength
FROM sums
