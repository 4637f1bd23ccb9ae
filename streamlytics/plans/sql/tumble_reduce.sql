-- Last-arrived ts and lowest temperature per sensor and 10 s window.
SELECT id, ts - ((ts % 10) + 10) % 10 + 10 AS window_end, arg_max(ts, seq) AS ts,
       min(temperature) AS temperature
FROM sensor_feed
WHERE id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL
GROUP BY 1, 2
