-- Count and mean per sensor and 10 s window of the readings not dropped as late
-- (a reading is late when an earlier reading of any sensor reached its window end + 2 s).
WITH {{readings}},
m AS (
  SELECT *, ts - ((ts % 10) + 10) % 10 + 10 AS window_end,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM readings)
SELECT id, window_end, count(*) AS n,
       CAST(sum(CAST(temperature AS DECIMAL(20,6))) AS DOUBLE) / count(*) AS mean
FROM m WHERE m IS NULL OR m < window_end + 2
GROUP BY id, window_end
