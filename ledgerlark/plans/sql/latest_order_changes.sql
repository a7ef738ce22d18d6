-- The change with the greatest seq per order.
SELECT change_id, order_id, order_no, customer_id, status, order_date, total_amount,
       changed_at, seq
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) AS rn
      FROM order_changes) WHERE rn = 1
