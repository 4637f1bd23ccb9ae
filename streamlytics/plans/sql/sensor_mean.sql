-- Mean temperature per sensor over all its readings.
SELECT id, CAST(sum(CAST(temperature AS DECIMAL(20,6))) AS DOUBLE) / count(*) AS mean
FROM sensor_feed WHERE id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL
GROUP BY id
