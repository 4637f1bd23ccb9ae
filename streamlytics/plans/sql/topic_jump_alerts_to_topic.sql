-- Jump alerts per id in record append order, as CSV alert values.
WITH {{topic}},
r AS (SELECT partition, "offset", id, tempture,
             lag(tempture) OVER (PARTITION BY id ORDER BY appended, partition, "offset") AS prev
      FROM decoded)
SELECT partition, "offset",
       CAST(id AS VARCHAR) || ',' || CAST(prev AS VARCHAR) || ',' || CAST(tempture AS VARCHAR) AS value
FROM r WHERE prev IS NOT NULL AND abs(tempture - prev) > 10.0
