-- Lowest TMIN per station rendered as report lines.
WITH m AS (
  SELECT station_id, CAST(CAST(min(value) AS DECIMAL(10,0)) * 0.18 + 32 AS DECIMAL(14,2)) AS t
  FROM station_readings
  WHERE element = 'TMIN' AND value IS NOT NULL AND value <> -9999
  GROUP BY station_id
)
SELECT CAST(row_number() OVER (ORDER BY station_id) AS INTEGER) AS pos,
       station_id || ' minimum temperature: ' || CAST(t AS VARCHAR) || ' F' AS line
FROM m ORDER BY pos
