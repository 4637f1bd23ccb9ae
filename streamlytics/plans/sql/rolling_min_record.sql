-- Per reading, the record with the lowest (temperature, seq) of its sensor so far.
WITH r AS (
  SELECT seq, id,
         min({'t': temperature, 's': seq, 'ts': ts}) OVER (
           PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM sensor_feed WHERE id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL)
SELECT seq, id, best.ts AS ts, best.t AS temperature FROM r
