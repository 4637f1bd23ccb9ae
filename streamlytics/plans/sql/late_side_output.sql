-- Readings whose window's allowed lateness expired before they arrived.
WITH {{readings}}, {{lateness}}
SELECT seq, id, ts, temperature FROM classed WHERE class = 'too_late'
