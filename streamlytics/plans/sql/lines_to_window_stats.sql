-- Count and mean per id and 10 s window over readings parsed from landed lines.
WITH {{parsed_lines}}
SELECT id, ts - ((ts % 10) + 10) % 10 + 10 AS window_end, count(*) AS n,
       CAST(sum(CAST(temperature AS DECIMAL(20,6))) AS DOUBLE) / count(*) AS mean
FROM line_readings GROUP BY 1, 2
