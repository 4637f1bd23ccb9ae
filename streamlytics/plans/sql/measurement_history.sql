-- Each id, time and temperature once, with its deliveries by each channel.
WITH {{parsed_lines}}, {{topic}},
deliveries AS (
  SELECT id, ts, temperature, 'feed' AS channel, received_at AS arrived FROM sensor_feed
  WHERE id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL
  UNION ALL
  SELECT id, ts, temperature, 'file', landed_at
  FROM parsed_lines JOIN (SELECT seq, landed_at FROM reading_lines) USING (seq) WHERE reason IS NULL
  UNION ALL
  SELECT 'sensor_' || id, "timestamp", tempture, 'topic', appended FROM decoded)
SELECT id, ts, temperature + 0.0 AS temperature, count(*) FILTER (channel = 'feed') AS feed_n,
       count(*) FILTER (channel = 'file') AS file_n, count(*) FILTER (channel = 'topic') AS topic_n,
       min(arrived) AS first_at
FROM deliveries GROUP BY id, ts, temperature + 0.0
