-- The change with the greatest seq per (product_id, warehouse).
SELECT product_id, warehouse, change_id, quantity, changed_at, seq
FROM (SELECT *, row_number() OVER (PARTITION BY product_id, warehouse ORDER BY seq DESC) AS rn
      FROM stock_changes) WHERE rn = 1
