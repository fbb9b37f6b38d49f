-- Truncated mean friend count per age.
SELECT age, CAST(CAST(sum(CAST(num_friends AS HUGEINT)) AS HUGEINT) // count(*) AS BIGINT) AS avg_friends
FROM friend_profiles
WHERE age IS NOT NULL AND num_friends IS NOT NULL
GROUP BY age
ORDER BY age
