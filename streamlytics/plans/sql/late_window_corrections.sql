-- Windows holding too-late readings: their reduce without and with these.
WITH {{readings}}, {{lateness}}
SELECT id, window_end, count(*) FILTER (class = 'too_late') AS late_n,
       arg_max(ts, seq) FILTER (class <> 'too_late') AS old_ts,
       min(temperature) FILTER (class <> 'too_late') AS old_temperature,
       arg_max(ts, seq) AS ts, min(temperature) AS temperature
FROM classed GROUP BY id, window_end HAVING late_n > 0
