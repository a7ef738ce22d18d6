-- Status values outside their allowed lists, compared exactly.
SELECT DISTINCT 'sales_orders' AS table_name, 'status' AS column_name, id AS row_id, CAST(status AS VARCHAR) AS value FROM sales_orders WHERE status IS NOT NULL AND status NOT IN ('draft', 'confirmed', 'shipped', 'completed', 'cancelled')
UNION ALL
SELECT DISTINCT 'stock_alerts' AS table_name, 'alert_status' AS column_name, id AS row_id, CAST(alert_status AS VARCHAR) AS value FROM stock_alerts WHERE alert_status IS NOT NULL AND alert_status NOT IN ('open', 'resolved')
UNION ALL
SELECT DISTINCT 'invoices' AS table_name, 'status' AS column_name, id AS row_id, CAST(status AS VARCHAR) AS value FROM invoices WHERE status IS NOT NULL AND status NOT IN ('pending', 'paid', 'overdue', 'cancelled')
UNION ALL
SELECT DISTINCT 'cron_job_logs' AS table_name, 'status' AS column_name, id AS row_id, CAST(status AS VARCHAR) AS value FROM cron_job_logs WHERE status IS NOT NULL AND status NOT IN ('success', 'error')
