-- Per UTC order date: counted orders, revenue and half-up average, over all dates.
WITH counted AS (
  SELECT DISTINCT * FROM sales_orders WHERE status <> 'cancelled' AND order_date IS NOT NULL),
agg AS (
  SELECT CAST(timezone('UTC', order_date) AS DATE) AS summary_date, count(*) AS n,
         CAST(sum(total_amount) * 100 AS HUGEINT) AS c
  FROM counted GROUP BY 1)
SELECT summary_date, CAST(n AS INTEGER) AS total_orders,
       CAST(c * 0.01 AS DECIMAL(16,2)) AS total_revenue,
       CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) * 0.01 AS DECIMAL(16,2)) AS avg_order_value
FROM agg
