-- The sensor's previous temperature as text, '0.0' for its first reading.
SELECT seq, id,
       coalesce(CAST(lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS VARCHAR), '0.0') AS previous
FROM sensor_feed WHERE id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL
