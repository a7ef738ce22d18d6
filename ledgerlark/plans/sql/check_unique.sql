-- Key values held by two or more rows, nulls in the key skipped.
SELECT 'products' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, count(*) AS rows FROM products WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'products' AS table_name, 'sku' AS key_columns, CAST(sku AS VARCHAR) AS key_value, count(*) AS rows FROM products WHERE sku IS NOT NULL GROUP BY sku HAVING count(*) > 1
UNION ALL
SELECT 'sales_orders' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, count(*) AS rows FROM sales_orders WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'sales_orders' AS table_name, 'order_no' AS key_columns, CAST(order_no AS VARCHAR) AS key_value, count(*) AS rows FROM sales_orders WHERE order_no IS NOT NULL GROUP BY order_no HAVING count(*) > 1
UNION ALL
SELECT 'inventory' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, count(*) AS rows FROM inventory WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'inventory' AS table_name, 'product_id,warehouse' AS key_columns, CAST(product_id AS VARCHAR) || '|' || CAST(warehouse AS VARCHAR) AS key_value, count(*) AS rows FROM inventory WHERE product_id IS NOT NULL AND warehouse IS NOT NULL GROUP BY product_id,warehouse HAVING count(*) > 1
UNION ALL
SELECT 'stock_alerts' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, count(*) AS rows FROM stock_alerts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'invoices' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, count(*) AS rows FROM invoices WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'invoices' AS table_name, 'invoice_no' AS key_columns, CAST(invoice_no AS VARCHAR) AS key_value, count(*) AS rows FROM invoices WHERE invoice_no IS NOT NULL GROUP BY invoice_no HAVING count(*) > 1
UNION ALL
SELECT 'exchange_rates' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, count(*) AS rows FROM exchange_rates WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'daily_sales_summary' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, count(*) AS rows FROM daily_sales_summary WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'daily_sales_summary' AS table_name, 'summary_date' AS key_columns, CAST(summary_date AS VARCHAR) AS key_value, count(*) AS rows FROM daily_sales_summary WHERE summary_date IS NOT NULL GROUP BY summary_date HAVING count(*) > 1
UNION ALL
SELECT 'cron_job_logs' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, count(*) AS rows FROM cron_job_logs WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
