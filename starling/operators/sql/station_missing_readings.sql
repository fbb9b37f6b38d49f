-- Rows and missing readings per station and element.
SELECT station_id, element, count(*) AS n_rows,
       count(*) FILTER (WHERE value IS NULL OR value = -9999) AS n_missing
FROM station_readings
GROUP BY station_id, element
