-- Rows read and violations per schema table; a table loads only without violations.
WITH v AS (
SELECT table_name, rule FROM (SELECT DISTINCT 'products' AS table_name, 'sku' AS column_name, id AS row_id, 'length' AS rule, CAST(length(sku) AS INTEGER) AS length FROM products WHERE length(sku) > 50 UNION ALL SELECT DISTINCT 'products' AS table_name, 'name' AS column_name, id AS row_id, 'length' AS rule, CAST(length(name) AS INTEGER) AS length FROM products WHERE length(name) > 200 UNION ALL SELECT DISTINCT 'sales_orders' AS table_name, 'order_no' AS column_name, id AS row_id, 'length' AS rule, CAST(length(order_no) AS INTEGER) AS length FROM sales_orders WHERE length(order_no) > 30 UNION ALL SELECT DISTINCT 'sales_orders' AS table_name, 'currency' AS column_name, id AS row_id, 'length' AS rule, CAST(length(currency) AS INTEGER) AS length FROM sales_orders WHERE length(currency) > 3 UNION ALL SELECT DISTINCT 'inventory' AS table_name, 'warehouse' AS column_name, id AS row_id, 'length' AS rule, CAST(length(warehouse) AS INTEGER) AS length FROM inventory WHERE length(warehouse) > 50 UNION ALL SELECT DISTINCT 'stock_alerts' AS table_name, 'warehouse' AS column_name, id AS row_id, 'length' AS rule, CAST(length(warehouse) AS INTEGER) AS length FROM stock_alerts WHERE length(warehouse) > 50 UNION ALL SELECT DISTINCT 'stock_alerts' AS table_name, 'alert_status' AS column_name, id AS row_id, 'length' AS rule, CAST(length(alert_status) AS INTEGER) AS length FROM stock_alerts WHERE length(alert_status) > 20 UNION ALL SELECT DISTINCT 'invoices' AS table_name, 'invoice_no' AS column_name, id AS row_id, 'length' AS rule, CAST(length(invoice_no) AS INTEGER) AS length FROM invoices WHERE length(invoice_no) > 30 UNION ALL SELECT DISTINCT 'exchange_rates' AS table_name, 'base_currency' AS column_name, id AS row_id, 'length' AS rule, CAST(length(base_currency) AS INTEGER) AS length FROM exchange_rates WHERE length(base_currency) > 3 UNION ALL SELECT DISTINCT 'exchange_rates' AS table_name, 'quote_currency' AS column_name, id AS row_id, 'length' AS rule, CAST(length(quote_currency) AS INTEGER) AS length FROM exchange_rates WHERE length(quote_currency) > 3 UNION ALL SELECT DISTINCT 'cron_job_logs' AS table_name, 'job_name' AS column_name, id AS row_id, 'length' AS rule, CAST(length(job_name) AS INTEGER) AS length FROM cron_job_logs WHERE length(job_name) > 100 UNION ALL SELECT DISTINCT 'cron_job_logs' AS table_name, 'status' AS column_name, id AS row_id, 'length' AS rule, CAST(length(status) AS INTEGER) AS length FROM cron_job_logs WHERE length(status) > 20 UNION ALL SELECT DISTINCT 'cron_job_logs' AS table_name, 'message' AS column_name, id AS row_id, 'length' AS rule, CAST(length(message) AS INTEGER) AS length FROM cron_job_logs WHERE length(message) > 500)
UNION ALL
SELECT table_name, 'not_null' AS rule FROM (SELECT DISTINCT 'products' AS table_name, 'id' AS column_name, id AS row_id FROM products WHERE id IS NULL UNION ALL SELECT DISTINCT 'products' AS table_name, 'category_id' AS column_name, id AS row_id FROM products WHERE category_id IS NULL UNION ALL SELECT DISTINCT 'products' AS table_name, 'sku' AS column_name, id AS row_id FROM products WHERE sku IS NULL UNION ALL SELECT DISTINCT 'products' AS table_name, 'name' AS column_name, id AS row_id FROM products WHERE name IS NULL UNION ALL SELECT DISTINCT 'products' AS table_name, 'unit_price' AS column_name, id AS row_id FROM products WHERE unit_price IS NULL UNION ALL SELECT DISTINCT 'products' AS table_name, 'cost_price' AS column_name, id AS row_id FROM products WHERE cost_price IS NULL UNION ALL SELECT DISTINCT 'products' AS table_name, 'reorder_level' AS column_name, id AS row_id FROM products WHERE reorder_level IS NULL UNION ALL SELECT DISTINCT 'products' AS table_name, 'is_active' AS column_name, id AS row_id FROM products WHERE is_active IS NULL UNION ALL SELECT DISTINCT 'sales_orders' AS table_name, 'id' AS column_name, id AS row_id FROM sales_orders WHERE id IS NULL UNION ALL SELECT DISTINCT 'sales_orders' AS table_name, 'order_no' AS column_name, id AS row_id FROM sales_orders WHERE order_no IS NULL UNION ALL SELECT DISTINCT 'sales_orders' AS table_name, 'customer_id' AS column_name, id AS row_id FROM sales_orders WHERE customer_id IS NULL UNION ALL SELECT DISTINCT 'sales_orders' AS table_name, 'status' AS column_name, id AS row_id FROM sales_orders WHERE status IS NULL UNION ALL SELECT DISTINCT 'sales_orders' AS table_name, 'order_date' AS column_name, id AS row_id FROM sales_orders WHERE order_date IS NULL UNION ALL SELECT DISTINCT 'sales_orders' AS table_name, 'currency' AS column_name, id AS row_id FROM sales_orders WHERE currency IS NULL UNION ALL SELECT DISTINCT 'sales_orders' AS table_name, 'total_amount' AS column_name, id AS row_id FROM sales_orders WHERE total_amount IS NULL UNION ALL SELECT DISTINCT 'inventory' AS table_name, 'id' AS column_name, id AS row_id FROM inventory WHERE id IS NULL UNION ALL SELECT DISTINCT 'inventory' AS table_name, 'product_id' AS column_name, id AS row_id FROM inventory WHERE product_id IS NULL UNION ALL SELECT DISTINCT 'inventory' AS table_name, 'warehouse' AS column_name, id AS row_id FROM inventory WHERE warehouse IS NULL UNION ALL SELECT DISTINCT 'inventory' AS table_name, 'quantity' AS column_name, id AS row_id FROM inventory WHERE quantity IS NULL UNION ALL SELECT DISTINCT 'inventory' AS table_name, 'updated_at' AS column_name, id AS row_id FROM inventory WHERE updated_at IS NULL UNION ALL SELECT DISTINCT 'stock_alerts' AS table_name, 'id' AS column_name, id AS row_id FROM stock_alerts WHERE id IS NULL UNION ALL SELECT DISTINCT 'stock_alerts' AS table_name, 'product_id' AS column_name, id AS row_id FROM stock_alerts WHERE product_id IS NULL UNION ALL SELECT DISTINCT 'stock_alerts' AS table_name, 'warehouse' AS column_name, id AS row_id FROM stock_alerts WHERE warehouse IS NULL UNION ALL SELECT DISTINCT 'stock_alerts' AS table_name, 'current_qty' AS column_name, id AS row_id FROM stock_alerts WHERE current_qty IS NULL UNION ALL SELECT DISTINCT 'stock_alerts' AS table_name, 'reorder_level' AS column_name, id AS row_id FROM stock_alerts WHERE reorder_level IS NULL UNION ALL SELECT DISTINCT 'stock_alerts' AS table_name, 'alert_status' AS column_name, id AS row_id FROM stock_alerts WHERE alert_status IS NULL UNION ALL SELECT DISTINCT 'stock_alerts' AS table_name, 'created_at' AS column_name, id AS row_id FROM stock_alerts WHERE created_at IS NULL UNION ALL SELECT DISTINCT 'invoices' AS table_name, 'id' AS column_name, id AS row_id FROM invoices WHERE id IS NULL UNION ALL SELECT DISTINCT 'invoices' AS table_name, 'invoice_no' AS column_name, id AS row_id FROM invoices WHERE invoice_no IS NULL UNION ALL SELECT DISTINCT 'invoices' AS table_name, 'order_id' AS column_name, id AS row_id FROM invoices WHERE order_id IS NULL UNION ALL SELECT DISTINCT 'invoices' AS table_name, 'issue_date' AS column_name, id AS row_id FROM invoices WHERE issue_date IS NULL UNION ALL SELECT DISTINCT 'invoices' AS table_name, 'due_date' AS column_name, id AS row_id FROM invoices WHERE due_date IS NULL UNION ALL SELECT DISTINCT 'invoices' AS table_name, 'amount' AS column_name, id AS row_id FROM invoices WHERE amount IS NULL UNION ALL SELECT DISTINCT 'invoices' AS table_name, 'status' AS column_name, id AS row_id FROM invoices WHERE status IS NULL UNION ALL SELECT DISTINCT 'exchange_rates' AS table_name, 'id' AS column_name, id AS row_id FROM exchange_rates WHERE id IS NULL UNION ALL SELECT DISTINCT 'exchange_rates' AS table_name, 'base_currency' AS column_name, id AS row_id FROM exchange_rates WHERE base_currency IS NULL UNION ALL SELECT DISTINCT 'exchange_rates' AS table_name, 'quote_currency' AS column_name, id AS row_id FROM exchange_rates WHERE quote_currency IS NULL UNION ALL SELECT DISTINCT 'exchange_rates' AS table_name, 'rate' AS column_name, id AS row_id FROM exchange_rates WHERE rate IS NULL UNION ALL SELECT DISTINCT 'exchange_rates' AS table_name, 'fetched_at' AS column_name, id AS row_id FROM exchange_rates WHERE fetched_at IS NULL UNION ALL SELECT DISTINCT 'daily_sales_summary' AS table_name, 'id' AS column_name, id AS row_id FROM daily_sales_summary WHERE id IS NULL UNION ALL SELECT DISTINCT 'daily_sales_summary' AS table_name, 'summary_date' AS column_name, id AS row_id FROM daily_sales_summary WHERE summary_date IS NULL UNION ALL SELECT DISTINCT 'daily_sales_summary' AS table_name, 'total_orders' AS column_name, id AS row_id FROM daily_sales_summary WHERE total_orders IS NULL UNION ALL SELECT DISTINCT 'daily_sales_summary' AS table_name, 'total_revenue' AS column_name, id AS row_id FROM daily_sales_summary WHERE total_revenue IS NULL UNION ALL SELECT DISTINCT 'daily_sales_summary' AS table_name, 'avg_order_value' AS column_name, id AS row_id FROM daily_sales_summary WHERE avg_order_value IS NULL UNION ALL SELECT DISTINCT 'daily_sales_summary' AS table_name, 'generated_at' AS column_name, id AS row_id FROM daily_sales_summary WHERE generated_at IS NULL UNION ALL SELECT DISTINCT 'cron_job_logs' AS table_name, 'id' AS column_name, id AS row_id FROM cron_job_logs WHERE id IS NULL UNION ALL SELECT DISTINCT 'cron_job_logs' AS table_name, 'job_name' AS column_name, id AS row_id FROM cron_job_logs WHERE job_name IS NULL UNION ALL SELECT DISTINCT 'cron_job_logs' AS table_name, 'run_at' AS column_name, id AS row_id FROM cron_job_logs WHERE run_at IS NULL UNION ALL SELECT DISTINCT 'cron_job_logs' AS table_name, 'status' AS column_name, id AS row_id FROM cron_job_logs WHERE status IS NULL)
UNION ALL
SELECT table_name, 'unique' AS rule FROM (SELECT 'products' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, count(*) AS rows FROM products WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1 UNION ALL SELECT 'products' AS table_name, 'sku' AS key_columns, CAST(sku AS VARCHAR) AS key_value, count(*) AS rows FROM products WHERE sku IS NOT NULL GROUP BY sku HAVING count(*) > 1 UNION ALL SELECT 'sales_orders' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, count(*) AS rows FROM sales_orders WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1 UNION ALL SELECT 'sales_orders' AS table_name, 'order_no' AS key_columns, CAST(order_no AS VARCHAR) AS key_value, count(*) AS rows FROM sales_orders WHERE order_no IS NOT NULL GROUP BY order_no HAVING count(*) > 1 UNION ALL SELECT 'inventory' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, count(*) AS rows FROM inventory WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1 UNION ALL SELECT 'inventory' AS table_name, 'product_id,warehouse' AS key_columns, CAST(product_id AS VARCHAR) || '|' || CAST(warehouse AS VARCHAR) AS key_value, count(*) AS rows FROM inventory WHERE product_id IS NOT NULL AND warehouse IS NOT NULL GROUP BY product_id,warehouse HAVING count(*) > 1 UNION ALL SELECT 'stock_alerts' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, count(*) AS rows FROM stock_alerts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1 UNION ALL SELECT 'invoices' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, count(*) AS rows FROM invoices WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1 UNION ALL SELECT 'invoices' AS table_name, 'invoice_no' AS key_columns, CAST(invoice_no AS VARCHAR) AS key_value, count(*) AS rows FROM invoices WHERE invoice_no IS NOT NULL GROUP BY invoice_no HAVING count(*) > 1 UNION ALL SELECT 'exchange_rates' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, count(*) AS rows FROM exchange_rates WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1 UNION ALL SELECT 'daily_sales_summary' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, count(*) AS rows FROM daily_sales_summary WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1 UNION ALL SELECT 'daily_sales_summary' AS table_name, 'summary_date' AS key_columns, CAST(summary_date AS VARCHAR) AS key_value, count(*) AS rows FROM daily_sales_summary WHERE summary_date IS NOT NULL GROUP BY summary_date HAVING count(*) > 1 UNION ALL SELECT 'cron_job_logs' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, count(*) AS rows FROM cron_job_logs WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT table_name, 'foreign_key' AS rule FROM (SELECT DISTINCT 'inventory' AS table_name, 'product_id' AS column_name, c.id AS row_id, c.product_id AS missing_value FROM inventory c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = c.product_id) UNION ALL SELECT DISTINCT 'stock_alerts' AS table_name, 'product_id' AS column_name, c.id AS row_id, c.product_id AS missing_value FROM stock_alerts c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = c.product_id) UNION ALL SELECT DISTINCT 'invoices' AS table_name, 'order_id' AS column_name, c.id AS row_id, c.order_id AS missing_value FROM invoices c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sales_orders p WHERE p.id = c.order_id))
UNION ALL
SELECT table_name, 'domain' AS rule FROM (SELECT DISTINCT 'sales_orders' AS table_name, 'status' AS column_name, id AS row_id, CAST(status AS VARCHAR) AS value FROM sales_orders WHERE status IS NOT NULL AND status NOT IN ('draft', 'confirmed', 'shipped', 'completed', 'cancelled') UNION ALL SELECT DISTINCT 'stock_alerts' AS table_name, 'alert_status' AS column_name, id AS row_id, CAST(alert_status AS VARCHAR) AS value FROM stock_alerts WHERE alert_status IS NOT NULL AND alert_status NOT IN ('open', 'resolved') UNION ALL SELECT DISTINCT 'invoices' AS table_name, 'status' AS column_name, id AS row_id, CAST(status AS VARCHAR) AS value FROM invoices WHERE status IS NOT NULL AND status NOT IN ('pending', 'paid', 'overdue', 'cancelled') UNION ALL SELECT DISTINCT 'cron_job_logs' AS table_name, 'status' AS column_name, id AS row_id, CAST(status AS VARCHAR) AS value FROM cron_job_logs WHERE status IS NOT NULL AND status NOT IN ('success', 'error'))
)
, r AS (SELECT 'products' AS table_name, count(*) AS rows_read FROM products UNION ALL SELECT 'sales_orders' AS table_name, count(*) AS rows_read FROM sales_orders UNION ALL SELECT 'inventory' AS table_name, count(*) AS rows_read FROM inventory UNION ALL SELECT 'stock_alerts' AS table_name, count(*) AS rows_read FROM stock_alerts UNION ALL SELECT 'invoices' AS table_name, count(*) AS rows_read FROM invoices UNION ALL SELECT 'exchange_rates' AS table_name, count(*) AS rows_read FROM exchange_rates UNION ALL SELECT 'daily_sales_summary' AS table_name, count(*) AS rows_read FROM daily_sales_summary UNION ALL SELECT 'cron_job_logs' AS table_name, count(*) AS rows_read FROM cron_job_logs),
c AS (SELECT table_name, count(*) AS violations FROM v GROUP BY table_name)
SELECT r.table_name, r.rows_read, coalesce(c.violations, 0) AS violations,
       CASE WHEN coalesce(c.violations, 0) = 0 THEN 'loaded' ELSE 'rejected' END AS status
FROM r LEFT JOIN c USING (table_name)
