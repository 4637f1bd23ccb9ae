-- Per reading, its own ts and its sensor's lowest temperature so far.
SELECT seq, id, ts,
       min(temperature) OVER (PARTITION BY id ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature
FROM sensor_feed WHERE id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL
