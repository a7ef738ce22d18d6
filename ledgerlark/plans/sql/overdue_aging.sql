-- Overdue invoices after the overdue run at 2026-07-01, by days past due.
WITH overdue AS (
  SELECT amount, DATE '2026-07-01' - due_date AS days FROM invoices
  WHERE status = 'overdue' OR (status = 'pending' AND due_date < DATE '2026-07-01'))
SELECT CASE WHEN days IS NULL THEN 'no due date' WHEN days < 1 THEN 'not yet due' WHEN days <= 30 THEN '1-30'
            WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90' ELSE 'over 90' END AS days_past_due,
       count(*) AS invoices, CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount
FROM overdue GROUP BY 1
