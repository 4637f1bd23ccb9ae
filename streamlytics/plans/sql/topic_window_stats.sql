-- Count and mean per integer id and 10 s window of decoded topic readings.
WITH {{topic}}
SELECT id, "timestamp" - (("timestamp" % 10) + 10) % 10 + 10 AS window_end, count(*) AS n,
       CAST(sum(CAST(tempture AS DECIMAL(20,6))) AS DOUBLE) / count(*) AS mean
FROM decoded GROUP BY 1, 2
