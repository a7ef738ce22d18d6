-- Each inventory row with a product, next to its reorder level and active flag.
SELECT i.id, i.product_id, i.warehouse, i.quantity, p.reorder_level, p.is_active
FROM inventory i JOIN products p ON p.id = i.product_id
