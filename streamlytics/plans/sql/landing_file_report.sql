-- Outcome of every landed line per file, and how far its readings trail earlier event times.
WITH {{parsed_lines}},
timed AS (SELECT *, CASE WHEN reason IS NULL THEN ts END AS t FROM parsed_lines),
late AS (SELECT *, max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top FROM timed)
SELECT file_name, count(*) AS n, count(*) FILTER (reason IS NULL) AS valid,
       count(*) FILTER (reason = 'too_few_fields') AS too_few_fields,
       count(*) FILTER (reason = 'bad_ts') AS bad_ts,
       count(*) FILTER (reason = 'bad_temperature') AS bad_temperature,
       min(t) AS first_ts, max(t) AS last_ts,
       max(CASE WHEN t IS NOT NULL THEN greatest(0, coalesce(top::HUGEINT - t, 0)) END)::DECIMAL(20, 0) AS max_lateness
FROM late GROUP BY file_name
