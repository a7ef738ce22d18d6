-- The summary as stored.
SELECT * FROM daily_sales_summary
