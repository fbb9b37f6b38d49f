-- Usable readings, unchanged.
SELECT station_id, obs_date, element, value
FROM station_readings
WHERE value IS NOT NULL AND value <> -9999
