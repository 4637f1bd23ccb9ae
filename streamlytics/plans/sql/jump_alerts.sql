-- Consecutive readings of a sensor more than 10 degrees apart.
WITH r AS (
  SELECT seq, id, temperature,
         lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS prev
  FROM sensor_feed WHERE id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL)
SELECT seq, id, prev AS previous, temperature AS current
FROM r WHERE prev IS NOT NULL AND abs(temperature - prev) > 10.0
