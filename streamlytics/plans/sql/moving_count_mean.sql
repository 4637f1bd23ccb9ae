-- Count and mean over each reading and the two before it in (ts, seq) order.
WITH r AS (
  SELECT * FROM sensor_feed WHERE id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL)
SELECT seq, id, count(*) OVER w AS n,
       CAST(sum(CAST(temperature AS DECIMAL(20,6))) OVER w AS DOUBLE) / count(*) OVER w AS mean
FROM r
WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
