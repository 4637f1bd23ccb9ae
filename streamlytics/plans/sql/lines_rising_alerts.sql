-- Sustained-rise alerts over readings parsed from landed lines, in (ts, seq) order.
WITH RECURSIVE {{parsed_lines}},
d AS (
  SELECT *, lag(temperature, 1, 0.0) OVER (PARTITION BY id ORDER BY ts, seq) AS prev,
         row_number() OVER (PARTITION BY id ORDER BY ts, seq) AS pos
  FROM line_readings),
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
  GROUP BY c.id, c.fall_pos, c.fall_ts)
SELECT id, ts + 10 AS fire_ts, '传感器' || id || '的温度连续10秒连续上升' AS message
FROM chain WHERE fall_ts IS NULL OR fall_ts >= ts + 10
