-- Invalid lines read again with semicolons, white space around the time, and written-out times.
WITH {{parsed_lines}},
again AS (
  SELECT seq, string_split(line, CASE WHEN contains(line, ',') THEN ',' ELSE ';' END) AS parts
  FROM parsed_lines WHERE reason IS NOT NULL),
fields AS (
  SELECT seq, parts[1] AS id,
         regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t1,
         regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t2
  FROM again WHERE len(parts) >= 3),
typed AS (
  SELECT seq, id,
         CASE WHEN regexp_full_match(t1, '[+-]?[0-9]+') THEN TRY_CAST(t1 AS BIGINT)
              WHEN regexp_full_match(t1, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN epoch(TRY_CAST(t1 AS TIMESTAMP))::BIGINT END AS ts,
         CASE WHEN regexp_full_match(t2, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(t2 AS DOUBLE)) THEN TRY_CAST(t2 AS DOUBLE) END AS temperature
  FROM fields)
SELECT * FROM typed WHERE ts IS NOT NULL AND temperature IS NOT NULL
