-- Every feed row once: each carries exactly one of the two tags.
SELECT seq, id, ts, temperature FROM sensor_feed
