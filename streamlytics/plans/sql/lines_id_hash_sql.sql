-- JVM string hash times 23 of each id parsed from landed lines.
WITH {{parsed_lines}},
u AS (
  SELECT seq, id,
         list_reduce(list_prepend(0::BIGINT, flatten(list_transform(string_split(id, ''), lambda c:
           CASE WHEN unicode(c) > 65535
                THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]
                ELSE [unicode(c)] END::BIGINT[]))),
           lambda h, x: (h * 31 + x) % 4294967296) AS h
  FROM line_readings),
s AS (SELECT seq, id, CASE WHEN id = '' THEN 0 ELSE (h * 23) % 4294967296 END AS x FROM u)
SELECT seq, id, CAST(CASE WHEN x >= 2147483648 THEN x - 4294967296 ELSE x END AS INTEGER) AS id_hash
FROM s
