-- Orders counted once, per category and hour of ordering.
WITH once AS (
  SELECT category, qty, date_trunc('hour', placed_at) AS hour FROM order_feed
  WHERE category IS NOT NULL AND qty IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1),
hours AS (SELECT hour, category, count(*) AS orders, sum(qty)::BIGINT AS qty FROM once GROUP BY ALL)
SELECT h.hour, h.category, h.orders, h.qty, h.qty - coalesce(p.qty, 0) AS change,
       (SELECT sum(t.qty)::BIGINT FROM hours t WHERE t.category = h.category AND t.hour <= h.hour) AS total,
       (SELECT 1 + count(*) FROM hours o WHERE o.hour = h.hour AND o.qty > h.qty) AS place
FROM hours h LEFT JOIN hours p ON p.category = h.category AND p.hour = h.hour - INTERVAL 1 HOUR
