-- Gaps of more than 60 s between a sensor's event times, and sensors still silent at the end.
WITH s AS (
  SELECT id, ts AS from_ts, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS to_ts
  FROM sensor_feed WHERE id IS NOT NULL AND ts IS NOT NULL)
SELECT id, from_ts, to_ts FROM s
WHERE coalesce(to_ts, (SELECT max(from_ts) FROM s)) - from_ts > 60
