-- Every second that a reading holds, up to 60 of them, counted in its hour.
WITH {{readings}},
latest AS (SELECT id, ts, arg_max(temperature, seq) AS temperature FROM readings GROUP BY id, ts),
held AS (
  SELECT id, ts, temperature,
         least(60, coalesce(lead(ts) OVER (PARTITION BY id ORDER BY ts) - ts, 60)) AS seconds
  FROM latest),
ticks AS (SELECT id, temperature, ts + unnest(range(seconds)) AS s FROM held)
SELECT id, (floor(s / 3600) * 3600)::BIGINT AS hour_start, count(*) AS seconds,
       count(*) FILTER (temperature > 30.0) AS hot_seconds, avg(temperature) AS mean
FROM ticks GROUP BY ALL
