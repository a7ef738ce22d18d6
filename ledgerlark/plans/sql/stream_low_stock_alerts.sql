-- Low rows of the final inventory (the batch merge of the whole stock feed); after the
-- stream every one of them is covered by an open alert.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id, warehouse
                                              ORDER BY seq DESC) AS rn
                 FROM stock_changes) WHERE rn = 1),
merged AS (
  SELECT i.id, i.product_id, i.warehouse,
         CASE WHEN l.product_id IS NULL THEN i.quantity ELSE l.quantity END AS quantity
  FROM inventory i LEFT JOIN latest l ON l.product_id = i.product_id AND l.warehouse = i.warehouse
  UNION ALL
  SELECT (SELECT coalesce(max(id), 0) FROM inventory)
           + row_number() OVER (ORDER BY l.product_id, l.warehouse) AS id,
         l.product_id, l.warehouse, l.quantity
  FROM latest l
  WHERE NOT EXISTS (SELECT 1 FROM inventory i
                    WHERE i.product_id = l.product_id AND i.warehouse = l.warehouse))
SELECT m.id, m.product_id, m.warehouse, m.quantity, p.reorder_level, TRUE AS has_open_alert
FROM merged m JOIN products p ON p.id = m.product_id
WHERE m.quantity <= p.reorder_level AND p.is_active
