-- Warnings with ids above 30 degrees, healthy notes without ids otherwise.
SELECT seq,
       CASE WHEN temperature > 30.0 THEN 'warning' ELSE 'healthy' END AS status,
       CASE WHEN temperature > 30.0 THEN id END AS id,
       temperature
FROM sensor_feed
