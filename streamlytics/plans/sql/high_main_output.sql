-- Main output of the threshold router: whole rows strictly above 30 degrees.
SELECT seq, id, ts, temperature FROM sensor_feed WHERE temperature > 30.0
