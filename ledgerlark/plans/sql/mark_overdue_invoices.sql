-- Every invoice; exactly 'pending' and due before today (2026-07-01) becomes 'overdue'.
SELECT id, invoice_no, order_id, issue_date, due_date, amount,
       CASE WHEN status = 'pending' AND due_date < DATE '2026-07-01' THEN 'overdue'
            ELSE status END AS status
FROM invoices
