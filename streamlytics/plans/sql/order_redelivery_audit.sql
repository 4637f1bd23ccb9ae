-- Live totals over all deliveries against totals that count each order once.
WITH d AS (SELECT * FROM order_feed WHERE category IS NOT NULL AND qty IS NOT NULL),
live AS (SELECT category, count(*) AS deliveries, sum(qty)::BIGINT AS live_total FROM d GROUP BY category),
once AS (SELECT category, qty FROM d QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1),
net AS (SELECT category, count(*) AS orders, sum(qty)::BIGINT AS net_total FROM once GROUP BY category)
SELECT category, deliveries, coalesce(orders, 0) AS orders, live_total, coalesce(net_total, 0) AS net_total,
       live_total - coalesce(net_total, 0) AS excess
FROM live LEFT JOIN net USING (category)
