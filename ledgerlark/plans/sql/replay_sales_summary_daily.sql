-- Nightly summary runs at 01:00 UTC from 2026-06-02 to 2026-07-01, tick by tick: orders
-- merged with the changes seen by each tick; each date keeps the measures of the last tick
-- that upserted it; dates never upserted keep their stored values.
WITH ticks AS (
  SELECT i, TIMESTAMPTZ '2026-06-02 01:00:00+00' + i * INTERVAL 1 DAY AS t,
         DATE '2026-06-02' + CAST(i AS INTEGER) AS today
  FROM range(0, 30) r(i)),
ch AS (SELECT DISTINCT * FROM order_changes),
so AS (SELECT DISTINCT * FROM sales_orders),
seen AS (
  SELECT ch.order_id, ticks.i, arg_max(ch.status, ch.seq) AS status,
         arg_max(ch.order_date, ch.seq) AS order_date,
         arg_max(ch.total_amount, ch.seq) AS total_amount
  FROM ch JOIN ticks ON ch.changed_at <= ticks.t GROUP BY ch.order_id, ticks.i),
state AS (
  SELECT o.id, t.i,
         CASE WHEN s.order_id IS NULL THEN o.status ELSE s.status END AS status,
         CASE WHEN s.order_id IS NULL THEN o.order_date ELSE s.order_date END AS order_date,
         CASE WHEN s.order_id IS NULL THEN o.total_amount ELSE s.total_amount END AS total_amount
  FROM so o CROSS JOIN ticks t LEFT JOIN seen s ON s.order_id = o.id AND s.i = t.i
  UNION ALL
  SELECT s.order_id, s.i, s.status, s.order_date, s.total_amount FROM seen s
  WHERE NOT EXISTS (SELECT 1 FROM so o WHERE o.id = s.order_id)),
daily AS (
  SELECT st.i, CAST(timezone('UTC', st.order_date) AS DATE) AS summary_date, count(*) AS n,
         CAST(sum(st.total_amount) * 100 AS HUGEINT) AS c
  FROM state st JOIN ticks t ON t.i = st.i
  WHERE st.status <> 'cancelled' AND CAST(timezone('UTC', st.order_date) AS DATE) >= t.today - 7
  GROUP BY st.i, 2),
last_tick AS (SELECT summary_date, max(i) AS i FROM daily GROUP BY summary_date),
upserted AS (
  SELECT d.summary_date, CAST(d.n AS INTEGER) AS total_orders,
         CAST(d.c * 0.01 AS DECIMAL(16,2)) AS total_revenue,
         CAST(sign(d.c) * ((2 * abs(d.c) + d.n) // (2 * d.n)) * 0.01 AS DECIMAL(16,2)) AS avg_order_value,
         TIMESTAMPTZ '2026-06-02 01:00:00+00' + d.i * INTERVAL 1 DAY AS generated_at
  FROM daily d JOIN last_tick l ON l.summary_date = d.summary_date AND l.i = d.i)
SELECT * FROM upserted
UNION ALL
SELECT summary_date, total_orders, total_revenue, avg_order_value, generated_at
FROM daily_sales_summary s
WHERE NOT EXISTS (SELECT 1 FROM upserted u WHERE u.summary_date = s.summary_date)
