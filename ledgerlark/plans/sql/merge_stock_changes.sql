-- Inventory after applying each position's newest level; new positions get ids above
-- the greatest inventory id, in (product_id, warehouse) order.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id, warehouse
                                              ORDER BY seq DESC) AS rn
                 FROM stock_changes) WHERE rn = 1)
SELECT i.id, i.product_id, i.warehouse,
       CASE WHEN l.product_id IS NULL THEN i.quantity ELSE l.quantity END AS quantity,
       CASE WHEN l.product_id IS NULL THEN i.updated_at ELSE l.changed_at END AS updated_at
FROM inventory i LEFT JOIN latest l ON l.product_id = i.product_id AND l.warehouse = i.warehouse
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM inventory)
         + row_number() OVER (ORDER BY l.product_id, l.warehouse) AS id,
       l.product_id, l.warehouse, l.quantity, l.changed_at
FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM inventory i
                  WHERE i.product_id = l.product_id AND i.warehouse = l.warehouse)
