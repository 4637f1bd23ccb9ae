-- On time, late but allowed, or too late, by the row-by-row watermark.
WITH {{readings}}, {{lateness}}
SELECT seq, id, window_end, class FROM classed
