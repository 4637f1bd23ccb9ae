-- Published totals per category plus a grand-total row with category NULL.
WITH o AS (SELECT category, qty FROM order_feed WHERE category IS NOT NULL AND qty IS NOT NULL)
SELECT category, CAST(sum(qty) AS BIGINT) AS total FROM o GROUP BY category
UNION ALL
SELECT NULL AS category, CAST(sum(qty) AS BIGINT) AS total FROM o
