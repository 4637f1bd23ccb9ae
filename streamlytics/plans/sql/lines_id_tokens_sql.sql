-- Parsed ids split at '_' as the JVM splits, with UTF-16 lengths.
WITH {{parsed_lines}},
t AS (SELECT seq, id, string_split(id, '_') AS parts FROM line_readings),
k AS (
  SELECT seq, id,
         CASE WHEN NOT contains(id, '_') THEN [id]
              ELSE parts[1 : list_reduce(list_prepend(0, list_transform(range(1, len(parts) + 1),
                     lambda i: CASE WHEN parts[i] <> '' THEN i ELSE 0 END)), lambda a, b: greatest(a, b))]
         END AS toks
  FROM t)
SELECT seq, id, w AS word,
       CAST(length(w) + len(list_filter(string_split(w, ''), lambda c: unicode(c) > 65535)) AS INTEGER)
         AS length
FROM k, unnest(toks) AS u(w)
