-- Truncated mean friend count per exact name.
SELECT name, CAST(CAST(sum(CAST(num_friends AS HUGEINT)) AS HUGEINT) // count(*) AS BIGINT) AS avg_friends
FROM friend_profiles
WHERE name IS NOT NULL AND num_friends IS NOT NULL
GROUP BY name
ORDER BY name
