split_lines AS (
  SELECT seq, file_name, line, string_split(line, ',') AS parts,
         regexp_replace(string_split(line, ',')[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t2
  FROM reading_lines),
checked_lines AS (
  SELECT seq, file_name, line, parts[1] AS id,
         CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS ts,
         CASE WHEN regexp_full_match(t2, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(t2 AS DOUBLE)) THEN TRY_CAST(t2 AS DOUBLE) END AS temperature,
         len(parts) AS n_fields
  FROM split_lines),
parsed_lines AS (
  SELECT *, CASE WHEN n_fields < 3 THEN 'too_few_fields' WHEN ts IS NULL THEN 'bad_ts'
                 WHEN temperature IS NULL THEN 'bad_temperature' END AS reason
  FROM checked_lines),
line_readings AS (
  SELECT seq, id, ts, temperature FROM parsed_lines WHERE reason IS NULL)
