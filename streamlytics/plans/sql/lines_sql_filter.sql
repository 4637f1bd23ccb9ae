-- Parsed readings above 10 degrees.
WITH {{parsed_lines}}
SELECT seq, id, temperature FROM line_readings WHERE temperature > 10.0
