-- Lowest TMIN reading per station in degrees Fahrenheit, exact.
SELECT station_id, CAST(CAST(min(value) AS DECIMAL(10,0)) * 0.18 + 32 AS DECIMAL(14,2)) AS min_temp_f
FROM station_readings
WHERE element = 'TMIN' AND value IS NOT NULL AND value <> -9999
GROUP BY station_id
ORDER BY station_id
