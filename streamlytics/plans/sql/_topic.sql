topic_text AS (
  SELECT partition, "offset", "timestamp", string_split(try(decode(value)), ',') AS parts
  FROM topic_messages WHERE value IS NOT NULL),
topic_fields AS (
  SELECT partition, "offset", "timestamp",
         regexp_replace(parts[1], '^"(.*)"$', '\1') AS f0,
         regexp_replace(parts[2], '^"(.*)"$', '\1') AS f1,
         regexp_replace(parts[3], '^"(.*)"$', '\1') AS f2
  FROM topic_text WHERE len(parts) = 3),
decoded AS (
  SELECT partition, "offset", "timestamp" AS appended, CAST(f0 AS INTEGER) AS id,
         CAST(f1 AS BIGINT) AS "timestamp", CAST(f2 AS DOUBLE) AS tempture
  FROM topic_fields
  WHERE f0 <> '' AND f1 <> '' AND f2 <> ''
    AND regexp_full_match(f0, '[+-]?[0-9]+') AND TRY_CAST(f0 AS INTEGER) IS NOT NULL
    AND regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL
    AND regexp_full_match(f2, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(f2 AS DOUBLE)))
