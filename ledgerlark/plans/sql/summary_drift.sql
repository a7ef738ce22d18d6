-- Stored summary rows whose measures differ from the counted orders of their UTC date.
WITH counted AS (SELECT DISTINCT * FROM sales_orders WHERE status <> 'cancelled'),
agg AS (
  SELECT CAST(timezone('UTC', order_date) AS DATE) AS summary_date, count(*) AS n,
         CAST(sum(total_amount) * 100 AS HUGEINT) AS c
  FROM counted GROUP BY 1),
actual AS (
  SELECT summary_date, CAST(n AS INTEGER) AS actual_orders,
         CAST(c * 0.01 AS DECIMAL(16,2)) AS actual_revenue,
         CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) * 0.01 AS DECIMAL(16,2)) AS actual_avg
  FROM agg),
joined AS (
  SELECT s.summary_date, s.total_orders AS stored_orders,
         coalesce(a.actual_orders, 0) AS actual_orders,
         s.total_revenue AS stored_revenue,
         coalesce(a.actual_revenue, CAST(0 AS DECIMAL(16,2))) AS actual_revenue,
         s.avg_order_value AS stored_avg,
         coalesce(a.actual_avg, CAST(0 AS DECIMAL(16,2))) AS actual_avg
  FROM daily_sales_summary s LEFT JOIN actual a USING (summary_date))
SELECT * FROM joined
WHERE stored_orders IS DISTINCT FROM actual_orders
   OR stored_revenue IS DISTINCT FROM actual_revenue
   OR stored_avg IS DISTINCT FROM actual_avg
