-- The feed with temperature renamed temp and an event-time column.
SELECT seq, id, ts, temperature AS temp, make_timestamp(ts * 1000000) AS rt FROM sensor_feed
