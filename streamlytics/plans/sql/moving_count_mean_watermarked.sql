-- Over-window count and mean in (ts, seq) order over the readings kept under a
-- 2 s watermark: a reading is dropped when an earlier reading of its sensor at or
-- after its time was already passed by the watermark.
WITH {{readings}},
m AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM readings),
kept AS (
  SELECT * FROM m r
  WHERE NOT EXISTS (
    SELECT 1 FROM readings k
    WHERE k.id = r.id AND k.seq < r.seq AND k.ts >= r.ts AND k.ts <= r.m - 2))
SELECT seq, id, count(*) OVER w AS n,
       CAST(sum(CAST(temperature AS DECIMAL(20,6))) OVER w AS DOUBLE) / count(*) OVER w AS mean
FROM kept
WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
