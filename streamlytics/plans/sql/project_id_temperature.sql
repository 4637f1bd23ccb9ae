-- Every feed row reduced to seq, id and temperature.
SELECT seq, id, temperature FROM sensor_feed
