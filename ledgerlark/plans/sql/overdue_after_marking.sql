-- Invoices overdue once the overdue job has run at 2026-07-01 12:00 UTC.
SELECT id, invoice_no, order_id, issue_date, due_date, amount, 'overdue' AS status
FROM invoices
WHERE status = 'overdue' OR (status = 'pending' AND due_date < DATE '2026-07-01')
