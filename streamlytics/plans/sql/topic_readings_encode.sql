-- Decoded topic readings encoded back to CSV text.
WITH {{topic}}
SELECT partition, "offset",
       CAST(id AS VARCHAR) || ',' || CAST("timestamp" AS VARCHAR) || ',' || CAST(tempture AS VARCHAR)
         AS value
FROM decoded
