-- Highest less lowest temperature per station and day in degrees Fahrenheit, exact.
SELECT station_id, obs_date,
  CAST((max(value) FILTER (element = 'TMAX') - min(value) FILTER (element = 'TMIN')) * 0.18 AS DECIMAL(14,2)) AS range_f
FROM station_readings
WHERE value IS NOT NULL AND value <> -9999
GROUP BY station_id, obs_date
HAVING count(*) FILTER (element = 'TMAX') > 0 AND count(*) FILTER (element = 'TMIN') > 0
