-- Profiles with name, age and friend count all present.
SELECT person_id, name, age, num_friends
FROM friend_profiles
WHERE name IS NOT NULL AND age IS NOT NULL AND num_friends IS NOT NULL
