-- Jump alerts plus a first-time marker row for each sensor's first reading.
WITH r AS (
  SELECT seq, id, temperature,
         lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS prev,
         row_number() OVER (PARTITION BY id ORDER BY seq) AS k
  FROM sensor_feed WHERE id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL)
SELECT seq, '第一次' AS id, 0.0::DOUBLE AS previous, 0.0::DOUBLE AS current FROM r WHERE k = 1
UNION ALL
SELECT seq, id, prev, temperature FROM r WHERE k > 1 AND abs(temperature - prev) > 10.0
