-- Window reduces with lateness over readings parsed from landed lines.
WITH {{parsed_lines}}, readings AS (SELECT * FROM line_readings), {{lateness}},
kept AS (SELECT * FROM classed WHERE class <> 'too_late'),
on_time AS (
  SELECT id, window_end, arg_max(ts, seq) AS ts, min(temperature) AS temperature
  FROM kept WHERE class = 'on_time' GROUP BY id, window_end),
fired AS (
  SELECT o.id, o.window_end,
         (SELECT min(c.seq) FROM classed c WHERE c.m_after * 1000 - 30 >= o.window_end * 1000 - 1)
           AS fire_seq,
         o.ts, o.temperature
  FROM on_time o),
late AS (
  SELECT k.id, k.window_end, k.seq AS fire_seq, k.ts,
         min(k.temperature) OVER (PARTITION BY k.id, k.window_end ORDER BY k.seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature,
         k.class
  FROM kept k)
SELECT id, window_end, fire_seq, ts, temperature FROM fired
UNION ALL
SELECT id, window_end, fire_seq, ts, temperature FROM late WHERE class = 'late_allowed'
