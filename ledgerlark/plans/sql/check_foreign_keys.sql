-- Child rows whose reference matches no parent id.
SELECT DISTINCT 'inventory' AS table_name, 'product_id' AS column_name, c.id AS row_id, c.product_id AS missing_value FROM inventory c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = c.product_id)
UNION ALL
SELECT DISTINCT 'stock_alerts' AS table_name, 'product_id' AS column_name, c.id AS row_id, c.product_id AS missing_value FROM stock_alerts c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = c.product_id)
UNION ALL
SELECT DISTINCT 'invoices' AS table_name, 'order_id' AS column_name, c.id AS row_id, c.order_id AS missing_value FROM invoices c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sales_orders p WHERE p.id = c.order_id)
