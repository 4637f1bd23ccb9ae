-- Jump alerts over readings parsed from landed lines.
WITH {{parsed_lines}},
r AS (SELECT seq, id, temperature, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS prev
      FROM line_readings)
SELECT seq, id, prev AS previous, temperature AS current
FROM r WHERE prev IS NOT NULL AND abs(temperature - prev) > 10.0
