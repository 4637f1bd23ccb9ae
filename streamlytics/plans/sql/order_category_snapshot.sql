-- After each order, every category seen so far with its latest running total.
WITH o AS (SELECT seq, category, qty FROM order_feed WHERE category IS NOT NULL AND qty IS NOT NULL),
r AS (SELECT seq, category,
             CAST(sum(qty) OVER (PARTITION BY category ORDER BY seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
      FROM o),
grid AS (SELECT o.seq, c.category FROM o CROSS JOIN (SELECT DISTINCT category FROM o) c),
filled AS (SELECT g.seq, g.category, r.total
           FROM grid g ASOF JOIN r ON g.category = r.category AND g.seq >= r.seq)
SELECT seq, map_from_entries(list({'key': category, 'value': total} ORDER BY category)) AS totals
FROM filled GROUP BY seq
