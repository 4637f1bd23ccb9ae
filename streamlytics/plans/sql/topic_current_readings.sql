-- The last valid record or tombstone of each key decides.
WITH {{topic}},
changes AS (
  SELECT DISTINCT m.key, m."timestamp" AS appended, m.partition, m."offset", d.id, d."timestamp", d.tempture
  FROM topic_messages m LEFT JOIN decoded d ON m.partition = d.partition AND m."offset" = d."offset"
  WHERE m.key IS NOT NULL AND (m.value IS NULL OR d.id IS NOT NULL)),
newest AS (
  SELECT * FROM changes
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY appended DESC, partition DESC, "offset" DESC) = 1)
SELECT partition, "offset", id, "timestamp", tempture FROM newest WHERE id IS NOT NULL
