-- Valid topic records decoded to typed readings.
WITH {{topic}}
SELECT partition, "offset", id, "timestamp", tempture FROM decoded
