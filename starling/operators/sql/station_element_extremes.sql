-- Least and greatest usable reading and reading count per station and element.
SELECT station_id, element, CAST(min(value) AS INTEGER) AS min_value, CAST(max(value) AS INTEGER) AS max_value,
       count(*) AS n
FROM station_readings
WHERE value IS NOT NULL AND value <> -9999
GROUP BY station_id, element
