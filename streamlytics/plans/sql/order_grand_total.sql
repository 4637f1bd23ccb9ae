-- Running total of all quantities after each order.
SELECT seq,
       CAST(sum(qty) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS grand_total
FROM order_feed WHERE category IS NOT NULL AND qty IS NOT NULL
