-- Side output of the threshold router: temperatures not above 30 (or NULL).
SELECT seq, temperature FROM sensor_feed WHERE temperature IS NULL OR NOT temperature > 30.0
