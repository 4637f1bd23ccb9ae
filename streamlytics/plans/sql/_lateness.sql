timed AS (
  SELECT seq, id, ts, temperature, ts - ((ts % 10) + 10) % 10 + 10 AS window_end,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM readings),
classed AS (
  SELECT *, greatest(coalesce(m, ts), ts) AS m_after,
         CASE WHEN m IS NULL OR m * 1000 - 30 < window_end * 1000 - 1 THEN 'on_time'
              WHEN m * 1000 - 30 < window_end * 1000 - 1 + 60000 THEN 'late_allowed'
              ELSE 'too_late' END AS class
  FROM timed)
