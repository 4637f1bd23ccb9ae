readings AS (
  SELECT seq, id, ts, temperature FROM sensor_feed
  WHERE id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL)
