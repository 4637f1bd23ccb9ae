-- Parsed readings routed to main (whole row, above 30) or side (temperature only).
WITH {{parsed_lines}}
SELECT seq, CASE WHEN temperature > 30.0 THEN 'main' ELSE 'side' END AS output,
       CASE WHEN temperature > 30.0 THEN id END AS id,
       CASE WHEN temperature > 30.0 THEN ts END AS ts, temperature
FROM line_readings
