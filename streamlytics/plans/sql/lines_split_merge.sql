-- Parsed readings as warnings (above 30, with id) and healthy notes (no id).
WITH {{parsed_lines}}
SELECT seq, CASE WHEN temperature > 30.0 THEN 'warning' ELSE 'healthy' END AS status,
       CASE WHEN temperature > 30.0 THEN id END AS id, temperature
FROM line_readings
