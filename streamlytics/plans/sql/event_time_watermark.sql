-- Event time of every timed feed row and the 30 ms watermark before it.
SELECT seq, make_timestamp(ts * 1000000) AS rt,
       make_timestamp(max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                      * 1000000 - 30000) AS watermark
FROM sensor_feed WHERE ts IS NOT NULL
