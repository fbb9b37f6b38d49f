-- Mean friend counts per age rendered as report lines.
WITH m AS (
  SELECT age, CAST(CAST(sum(CAST(num_friends AS HUGEINT)) AS HUGEINT) // count(*) AS BIGINT) AS avg_friends
  FROM friend_profiles WHERE age IS NOT NULL AND num_friends IS NOT NULL GROUP BY age
)
SELECT CAST(row_number() OVER (ORDER BY age) AS INTEGER) AS pos,
       '(' || CAST(age AS VARCHAR) || ',' || CAST(avg_friends AS VARCHAR) || ')' AS line
FROM m ORDER BY pos
