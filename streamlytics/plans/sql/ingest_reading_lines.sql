-- Valid landed lines typed as readings.
WITH {{parsed_lines}}
SELECT seq, id, ts, temperature FROM line_readings
