-- Invoices stored with status exactly 'overdue'.
SELECT * FROM invoices WHERE status = 'overdue'
