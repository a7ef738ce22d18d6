-- Orders whose newest change dates them before the window start 2026-06-24 00:00 UTC (today - 7).
SELECT order_id, change_id, order_date, status, total_amount, changed_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) AS rn
      FROM order_changes) WHERE rn = 1 AND order_date < TIMESTAMPTZ '2026-06-24 00:00:00+00'
