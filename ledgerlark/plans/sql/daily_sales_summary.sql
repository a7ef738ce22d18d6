-- The summary after upserting per-date measures of counted orders since today - 7.
WITH counted AS (
  SELECT DISTINCT * FROM sales_orders
  WHERE status <> 'cancelled' AND order_date >= TIMESTAMPTZ '2026-06-24 00:00:00+00'),
agg AS (
  SELECT CAST(timezone('UTC', order_date) AS DATE) AS summary_date, count(*) AS n,
         CAST(sum(total_amount) * 100 AS HUGEINT) AS c
  FROM counted GROUP BY 1),
daily AS (
  SELECT summary_date, CAST(n AS INTEGER) AS total_orders,
         CAST(c * 0.01 AS DECIMAL(16,2)) AS total_revenue,
         CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) * 0.01 AS DECIMAL(16,2)) AS avg_order_value
  FROM agg),
updated AS (
  SELECT s.id, s.summary_date,
         coalesce(d.total_orders, s.total_orders) AS total_orders,
         coalesce(d.total_revenue, s.total_revenue) AS total_revenue,
         coalesce(d.avg_order_value, s.avg_order_value) AS avg_order_value,
         CASE WHEN d.summary_date IS NULL THEN s.generated_at
              ELSE TIMESTAMPTZ '2026-07-01 12:00:00+00' END AS generated_at
  FROM daily_sales_summary s LEFT JOIN daily d USING (summary_date)),
inserted AS (
  SELECT (SELECT coalesce(max(id), 0) FROM daily_sales_summary)
           + row_number() OVER (ORDER BY d.summary_date) AS id,
         d.summary_date, d.total_orders, d.total_revenue, d.avg_order_value,
         TIMESTAMPTZ '2026-07-01 12:00:00+00' AS generated_at
  FROM daily d
  WHERE NOT EXISTS (SELECT 1 FROM daily_sales_summary s WHERE s.summary_date = d.summary_date))
SELECT * FROM updated UNION ALL SELECT * FROM inserted
