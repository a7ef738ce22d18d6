-- Every stock alert as stored.
SELECT * FROM stock_alerts
