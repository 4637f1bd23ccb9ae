-- Feed rows strictly above 10 degrees.
SELECT seq, id, temperature FROM sensor_feed WHERE temperature > 10.0
