-- Alerts of a sensor no more than 60 seconds apart are one incident.
WITH RECURSIVE {{readings}},
arrivals AS (SELECT *, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS before FROM readings),
d AS (
  SELECT *, lag(temperature, 1, 0.0) OVER (PARTITION BY id ORDER BY ts, seq) AS prev,
         row_number() OVER (PARTITION BY id ORDER BY ts, seq) AS pos
  FROM readings),
rise AS (SELECT id, pos, ts FROM d WHERE temperature > prev),
fall AS (SELECT id, pos, ts FROM d WHERE temperature < prev),
arm AS (
  SELECT r.id, r.pos, r.ts, f.pos AS fall_pos, f.ts AS fall_ts
  FROM rise r ASOF LEFT JOIN fall f ON r.id = f.id AND r.pos < f.pos),
chain AS (
  SELECT id, fall_pos, fall_ts, min(ts) AS ts FROM arm GROUP BY id, fall_pos, fall_ts
  UNION ALL
  SELECT c.id, c.fall_pos, c.fall_ts, min(a.ts)
  FROM chain c JOIN arm a
    ON a.id = c.id AND a.fall_pos IS NOT DISTINCT FROM c.fall_pos AND a.ts >= c.ts + 10
  GROUP BY c.id, c.fall_pos, c.fall_ts),
alerts AS (
  SELECT id, ts AS fired, abs(temperature - before) AS change FROM arrivals WHERE abs(temperature - before) > 10.0
  UNION ALL
  SELECT id, ts + 10, NULL FROM chain WHERE fall_ts IS NULL OR fall_ts >= ts + 10),
marked AS (
  SELECT *, CASE WHEN fired - lag(fired) OVER (PARTITION BY id ORDER BY fired) <= 60 THEN 0 ELSE 1 END AS starts FROM alerts),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY fired RANGE UNBOUNDED PRECEDING) AS incident FROM marked)
SELECT id, min(fired) AS start_ts, max(fired) AS end_ts, count(change) AS jumps,
       count(*) - count(change) AS rises, max(change) AS max_change
FROM numbered GROUP BY id, incident
