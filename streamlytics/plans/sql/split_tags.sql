-- Every feed row tagged high (strictly above 30) or low.
SELECT seq, id, ts, temperature,
       [CASE WHEN temperature > 30.0 THEN 'high' ELSE 'low' END] AS tags
FROM sensor_feed
