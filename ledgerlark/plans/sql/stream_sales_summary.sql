-- Summary rows of the window (from today - 7 = 2026-06-24) over the final order state,
-- that is the batch merge of the whole order feed, stamped with the clock.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) AS rn
                 FROM order_changes) WHERE rn = 1),
orders AS (SELECT DISTINCT * FROM sales_orders),
merged AS (
  SELECT coalesce(o.id, l.order_id) AS id,
         CASE WHEN l.order_id IS NULL THEN o.status ELSE l.status END AS status,
         CASE WHEN l.order_id IS NULL THEN o.order_date ELSE l.order_date END AS order_date,
         CASE WHEN l.order_id IS NULL THEN o.total_amount ELSE l.total_amount END AS total_amount
  FROM orders o FULL OUTER JOIN latest l ON o.id = l.order_id),
agg AS (
  SELECT CAST(timezone('UTC', order_date) AS DATE) AS summary_date, count(*) AS n,
         CAST(sum(total_amount) * 100 AS HUGEINT) AS c
  FROM merged
  WHERE status <> 'cancelled' AND order_date >= TIMESTAMPTZ '2026-06-24 00:00:00+00'
  GROUP BY 1)
SELECT summary_date, CAST(n AS INTEGER) AS total_orders,
       CAST(c * 0.01 AS DECIMAL(16,2)) AS total_revenue,
       CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) * 0.01 AS DECIMAL(16,2)) AS avg_order_value,
       TIMESTAMPTZ '2026-07-01 12:00:00+00' AS generated_at
FROM agg
