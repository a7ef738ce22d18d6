-- Nulls in required columns of the eight schema tables, one row per table, column and id.
SELECT DISTINCT 'products' AS table_name, 'id' AS column_name, id AS row_id FROM products WHERE id IS NULL
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'category_id' AS column_name, id AS row_id FROM products WHERE category_id IS NULL
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'sku' AS column_name, id AS row_id FROM products WHERE sku IS NULL
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'name' AS column_name, id AS row_id FROM products WHERE name IS NULL
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'unit_price' AS column_name, id AS row_id FROM products WHERE unit_price IS NULL
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'cost_price' AS column_name, id AS row_id FROM products WHERE cost_price IS NULL
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'reorder_level' AS column_name, id AS row_id FROM products WHERE reorder_level IS NULL
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'is_active' AS column_name, id AS row_id FROM products WHERE is_active IS NULL
UNION ALL
SELECT DISTINCT 'sales_orders' AS table_name, 'id' AS column_name, id AS row_id FROM sales_orders WHERE id IS NULL
UNION ALL
SELECT DISTINCT 'sales_orders' AS table_name, 'order_no' AS column_name, id AS row_id FROM sales_orders WHERE order_no IS NULL
UNION ALL
SELECT DISTINCT 'sales_orders' AS table_name, 'customer_id' AS column_name, id AS row_id FROM sales_orders WHERE customer_id IS NULL
UNION ALL
SELECT DISTINCT 'sales_orders' AS table_name, 'status' AS column_name, id AS row_id FROM sales_orders WHERE status IS NULL
UNION ALL
SELECT DISTINCT 'sales_orders' AS table_name, 'order_date' AS column_name, id AS row_id FROM sales_orders WHERE order_date IS NULL
UNION ALL
SELECT DISTINCT 'sales_orders' AS table_name, 'currency' AS column_name, id AS row_id FROM sales_orders WHERE currency IS NULL
UNION ALL
SELECT DISTINCT 'sales_orders' AS table_name, 'total_amount' AS column_name, id AS row_id FROM sales_orders WHERE total_amount IS NULL
UNION ALL
SELECT DISTINCT 'inventory' AS table_name, 'id' AS column_name, id AS row_id FROM inventory WHERE id IS NULL
UNION ALL
SELECT DISTINCT 'inventory' AS table_name, 'product_id' AS column_name, id AS row_id FROM inventory WHERE product_id IS NULL
UNION ALL
SELECT DISTINCT 'inventory' AS table_name, 'warehouse' AS column_name, id AS row_id FROM inventory WHERE warehouse IS NULL
UNION ALL
SELECT DISTINCT 'inventory' AS table_name, 'quantity' AS column_name, id AS row_id FROM inventory WHERE quantity IS NULL
UNION ALL
SELECT DISTINCT 'inventory' AS table_name, 'updated_at' AS column_name, id AS row_id FROM inventory WHERE updated_at IS NULL
UNION ALL
SELECT DISTINCT 'stock_alerts' AS table_name, 'id' AS column_name, id AS row_id FROM stock_alerts WHERE id IS NULL
UNION ALL
SELECT DISTINCT 'stock_alerts' AS table_name, 'product_id' AS column_name, id AS row_id FROM stock_alerts WHERE product_id IS NULL
UNION ALL
SELECT DISTINCT 'stock_alerts' AS table_name, 'warehouse' AS column_name, id AS row_id FROM stock_alerts WHERE warehouse IS NULL
UNION ALL
SELECT DISTINCT 'stock_alerts' AS table_name, 'current_qty' AS column_name, id AS row_id FROM stock_alerts WHERE current_qty IS NULL
UNION ALL
SELECT DISTINCT 'stock_alerts' AS table_name, 'reorder_level' AS column_name, id AS row_id FROM stock_alerts WHERE reorder_level IS NULL
UNION ALL
SELECT DISTINCT 'stock_alerts' AS table_name, 'alert_status' AS column_name, id AS row_id FROM stock_alerts WHERE alert_status IS NULL
UNION ALL
SELECT DISTINCT 'stock_alerts' AS table_name, 'created_at' AS column_name, id AS row_id FROM stock_alerts WHERE created_at IS NULL
UNION ALL
SELECT DISTINCT 'invoices' AS table_name, 'id' AS column_name, id AS row_id FROM invoices WHERE id IS NULL
UNION ALL
SELECT DISTINCT 'invoices' AS table_name, 'invoice_no' AS column_name, id AS row_id FROM invoices WHERE invoice_no IS NULL
UNION ALL
SELECT DISTINCT 'invoices' AS table_name, 'order_id' AS column_name, id AS row_id FROM invoices WHERE order_id IS NULL
UNION ALL
SELECT DISTINCT 'invoices' AS table_name, 'issue_date' AS column_name, id AS row_id FROM invoices WHERE issue_date IS NULL
UNION ALL
SELECT DISTINCT 'invoices' AS table_name, 'due_date' AS column_name, id AS row_id FROM invoices WHERE due_date IS NULL
UNION ALL
SELECT DISTINCT 'invoices' AS table_name, 'amount' AS column_name, id AS row_id FROM invoices WHERE amount IS NULL
UNION ALL
SELECT DISTINCT 'invoices' AS table_name, 'status' AS column_name, id AS row_id FROM invoices WHERE status IS NULL
UNION ALL
SELECT DISTINCT 'exchange_rates' AS table_name, 'id' AS column_name, id AS row_id FROM exchange_rates WHERE id IS NULL
UNION ALL
SELECT DISTINCT 'exchange_rates' AS table_name, 'base_currency' AS column_name, id AS row_id FROM exchange_rates WHERE base_currency IS NULL
UNION ALL
SELECT DISTINCT 'exchange_rates' AS table_name, 'quote_currency' AS column_name, id AS row_id FROM exchange_rates WHERE quote_currency IS NULL
UNION ALL
SELECT DISTINCT 'exchange_rates' AS table_name, 'rate' AS column_name, id AS row_id FROM exchange_rates WHERE rate IS NULL
UNION ALL
SELECT DISTINCT 'exchange_rates' AS table_name, 'fetched_at' AS column_name, id AS row_id FROM exchange_rates WHERE fetched_at IS NULL
UNION ALL
SELECT DISTINCT 'daily_sales_summary' AS table_name, 'id' AS column_name, id AS row_id FROM daily_sales_summary WHERE id IS NULL
UNION ALL
SELECT DISTINCT 'daily_sales_summary' AS table_name, 'summary_date' AS column_name, id AS row_id FROM daily_sales_summary WHERE summary_date IS NULL
UNION ALL
SELECT DISTINCT 'daily_sales_summary' AS table_name, 'total_orders' AS column_name, id AS row_id FROM daily_sales_summary WHERE total_orders IS NULL
UNION ALL
SELECT DISTINCT 'daily_sales_summary' AS table_name, 'total_revenue' AS column_name, id AS row_id FROM daily_sales_summary WHERE total_revenue IS NULL
UNION ALL
SELECT DISTINCT 'daily_sales_summary' AS table_name, 'avg_order_value' AS column_name, id AS row_id FROM daily_sales_summary WHERE avg_order_value IS NULL
UNION ALL
SELECT DISTINCT 'daily_sales_summary' AS table_name, 'generated_at' AS column_name, id AS row_id FROM daily_sales_summary WHERE generated_at IS NULL
UNION ALL
SELECT DISTINCT 'cron_job_logs' AS table_name, 'id' AS column_name, id AS row_id FROM cron_job_logs WHERE id IS NULL
UNION ALL
SELECT DISTINCT 'cron_job_logs' AS table_name, 'job_name' AS column_name, id AS row_id FROM cron_job_logs WHERE job_name IS NULL
UNION ALL
SELECT DISTINCT 'cron_job_logs' AS table_name, 'run_at' AS column_name, id AS row_id FROM cron_job_logs WHERE run_at IS NULL
UNION ALL
SELECT DISTINCT 'cron_job_logs' AS table_name, 'status' AS column_name, id AS row_id FROM cron_job_logs WHERE status IS NULL
