-- Rolling minimum record per id over readings parsed from landed lines.
WITH {{parsed_lines}},
r AS (
  SELECT seq, id,
         min({'t': temperature, 's': seq, 'ts': ts}) OVER (
           PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM line_readings)
SELECT seq, id, best.ts AS ts, best.t AS temperature FROM r
