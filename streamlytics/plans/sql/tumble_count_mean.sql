-- Count and order-independent mean per sensor and 10 s window.
SELECT id, ts - ((ts % 10) + 10) % 10 + 10 AS window_end, count(*) AS n,
       CAST(sum(CAST(temperature AS DECIMAL(20,6))) AS DOUBLE) / count(*) AS mean
FROM sensor_feed
WHERE id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL
GROUP BY 1, 2
