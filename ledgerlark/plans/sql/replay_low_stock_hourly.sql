-- Hourly low-stock runs from 2026-06-24 01:00 to 2026-07-01 12:00 UTC, tick by tick: the
-- inventory at each tick merged with the changes seen by then; a position raises at its
-- first low tick (alerts stay open), unless a stored open alert covers it.
WITH ticks AS (
  SELECT i, TIMESTAMPTZ '2026-06-24 01:00:00+00' + i * INTERVAL 1 HOUR AS t
  FROM range(0, 180) r(i)),
ch AS (SELECT DISTINCT * FROM stock_changes),
seen AS (
  SELECT ch.product_id, ch.warehouse, ticks.i, arg_max(ch.quantity, ch.seq) AS qty
  FROM ch JOIN ticks ON ch.changed_at <= ticks.t
  GROUP BY ch.product_id, ch.warehouse, ticks.i),
stored_rows AS (
  SELECT inv.product_id, inv.warehouse, t.i, coalesce(s.qty, inv.quantity) AS qty
  FROM inventory inv CROSS JOIN ticks t
  LEFT JOIN seen s ON s.product_id = inv.product_id AND s.warehouse = inv.warehouse AND s.i = t.i),
new_rows AS (
  SELECT s.product_id, s.warehouse, s.i, s.qty FROM seen s
  WHERE NOT EXISTS (SELECT 1 FROM inventory inv
                    WHERE inv.product_id = s.product_id AND inv.warehouse = s.warehouse)),
low AS (
  SELECT r.*, p.reorder_level
  FROM (SELECT * FROM stored_rows UNION ALL SELECT * FROM new_rows) r
  JOIN products p ON p.id = r.product_id
  WHERE r.qty <= p.reorder_level AND p.is_active),
first_low AS (SELECT product_id, warehouse, min(i) AS i FROM low GROUP BY product_id, warehouse)
SELECT l.product_id, l.warehouse, l.qty AS current_qty, l.reorder_level, 'open' AS alert_status,
       TIMESTAMPTZ '2026-06-24 01:00:00+00' + l.i * INTERVAL 1 HOUR AS created_at
FROM low l JOIN first_low f ON f.product_id = l.product_id AND f.warehouse = l.warehouse AND f.i = l.i
WHERE NOT EXISTS (SELECT 1 FROM stock_alerts a WHERE a.product_id = l.product_id
                  AND a.warehouse = l.warehouse AND a.alert_status = 'open')
