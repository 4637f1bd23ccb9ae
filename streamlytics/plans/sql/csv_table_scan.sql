-- Landed lines read as headerless CSV with optional quotes, keeping well-formed readings.
WITH l AS (SELECT regexp_replace(line, '\r$', '') AS line FROM reading_lines),
f AS (SELECT string_split(line, ',') AS parts FROM l),
u AS (SELECT regexp_replace(parts[1], '^"(.*)"$', '\1') AS f0,
             regexp_replace(parts[2], '^"(.*)"$', '\1') AS f1,
             regexp_replace(parts[3], '^"(.*)"$', '\1') AS f2
      FROM f WHERE len(parts) = 3)
SELECT f0 AS id, CAST(f1 AS BIGINT) AS ts, CAST(f2 AS DOUBLE) AS temperature FROM u
WHERE regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL
  AND regexp_full_match(f2, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(f2 AS DOUBLE))
