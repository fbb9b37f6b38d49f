-- Mean friend counts per name rendered as report lines.
WITH m AS (
  SELECT name, CAST(CAST(sum(CAST(num_friends AS HUGEINT)) AS HUGEINT) // count(*) AS BIGINT) AS avg_friends
  FROM friend_profiles WHERE name IS NOT NULL AND num_friends IS NOT NULL GROUP BY name
)
SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS pos,
       '(' || name || ',' || CAST(avg_friends AS VARCHAR) || ')' AS line
FROM m ORDER BY pos
