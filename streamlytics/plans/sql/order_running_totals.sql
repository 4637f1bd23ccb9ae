-- Running quantity per category after each order.
SELECT seq, category,
       CAST(sum(qty) OVER (PARTITION BY category ORDER BY seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_qty
FROM order_feed WHERE category IS NOT NULL AND qty IS NOT NULL
