-- Mean daily high and low in degrees Fahrenheit and total precipitation per station and month.
WITH days AS (
  SELECT station_id, obs_date, max(value) FILTER (element = 'TMAX') AS high,
    min(value) FILTER (element = 'TMIN') AS low, max(value) FILTER (element = 'PRCP') AS wet
  FROM station_readings
  WHERE value IS NOT NULL AND value <> -9999 AND element IN ('TMAX', 'TMIN', 'PRCP')
  GROUP BY station_id, obs_date)
SELECT station_id, CAST(date_trunc('month', obs_date) AS DATE) AS month,
  avg(high) * 0.18::DOUBLE + 32 AS mean_high_f, avg(low) * 0.18::DOUBLE + 32 AS mean_low_f,
  CAST(CAST(sum(wet) AS DECIMAL(13,0)) * 0.1 AS DECIMAL(14,1)) AS precipitation_mm
FROM days
GROUP BY ALL
