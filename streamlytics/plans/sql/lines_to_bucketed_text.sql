-- Record text of parsed readings with their UTC event hour.
WITH {{parsed_lines}}
SELECT strftime(make_timestamp(ts * 1000000), '%Y-%m-%d--%H') AS bucket,
       'sensor(' || id || ',' || ts || ',' || CAST(temperature AS VARCHAR) || ')' AS line
FROM line_readings
