-- Record text of every timed feed row with its UTC event hour.
SELECT strftime(make_timestamp(ts * 1000000), '%Y-%m-%d--%H') AS bucket,
       'sensor(' || coalesce(id, 'null') || ',' || ts || ','
         || coalesce(CAST(temperature AS VARCHAR), 'null') || ')' AS line
FROM sensor_feed WHERE ts IS NOT NULL
