-- Strings longer than their limits (stored types equal the declared ones, so nothing overflows).
SELECT DISTINCT 'products' AS table_name, 'sku' AS column_name, id AS row_id, 'length' AS rule, CAST(length(sku) AS INTEGER) AS length FROM products WHERE length(sku) > 50
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'name' AS column_name, id AS row_id, 'length' AS rule, CAST(length(name) AS INTEGER) AS length FROM products WHERE length(name) > 200
UNION ALL
SELECT DISTINCT 'sales_orders' AS table_name, 'order_no' AS column_name, id AS row_id, 'length' AS rule, CAST(length(order_no) AS INTEGER) AS length FROM sales_orders WHERE length(order_no) > 30
UNION ALL
SELECT DISTINCT 'sales_orders' AS table_name, 'currency' AS column_name, id AS row_id, 'length' AS rule, CAST(length(currency) AS INTEGER) AS length FROM sales_orders WHERE length(currency) > 3
UNION ALL
SELECT DISTINCT 'inventory' AS table_name, 'warehouse' AS column_name, id AS row_id, 'length' AS rule, CAST(length(warehouse) AS INTEGER) AS length FROM inventory WHERE length(warehouse) > 50
UNION ALL
SELECT DISTINCT 'stock_alerts' AS table_name, 'warehouse' AS column_name, id AS row_id, 'length' AS rule, CAST(length(warehouse) AS INTEGER) AS length FROM stock_alerts WHERE length(warehouse) > 50
UNION ALL
SELECT DISTINCT 'stock_alerts' AS table_name, 'alert_status' AS column_name, id AS row_id, 'length' AS rule, CAST(length(alert_status) AS INTEGER) AS length FROM stock_alerts WHERE length(alert_status) > 20
UNION ALL
SELECT DISTINCT 'invoices' AS table_name, 'invoice_no' AS column_name, id AS row_id, 'length' AS rule, CAST(length(invoice_no) AS INTEGER) AS length FROM invoices WHERE length(invoice_no) > 30
UNION ALL
SELECT DISTINCT 'exchange_rates' AS table_name, 'base_currency' AS column_name, id AS row_id, 'length' AS rule, CAST(length(base_currency) AS INTEGER) AS length FROM exchange_rates WHERE length(base_currency) > 3
UNION ALL
SELECT DISTINCT 'exchange_rates' AS table_name, 'quote_currency' AS column_name, id AS row_id, 'length' AS rule, CAST(length(quote_currency) AS INTEGER) AS length FROM exchange_rates WHERE length(quote_currency) > 3
UNION ALL
SELECT DISTINCT 'cron_job_logs' AS table_name, 'job_name' AS column_name, id AS row_id, 'length' AS rule, CAST(length(job_name) AS INTEGER) AS length FROM cron_job_logs WHERE length(job_name) > 100
UNION ALL
SELECT DISTINCT 'cron_job_logs' AS table_name, 'status' AS column_name, id AS row_id, 'length' AS rule, CAST(length(status) AS INTEGER) AS length FROM cron_job_logs WHERE length(status) > 20
UNION ALL
SELECT DISTINCT 'cron_job_logs' AS table_name, 'message' AS column_name, id AS row_id, 'length' AS rule, CAST(length(message) AS INTEGER) AS length FROM cron_job_logs WHERE length(message) > 500
