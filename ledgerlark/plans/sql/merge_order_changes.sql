-- The order table after applying each order's newest change; new orders get currency THB.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) AS rn
                 FROM order_changes) WHERE rn = 1),
orders AS (SELECT DISTINCT * FROM sales_orders)
SELECT coalesce(o.id, l.order_id) AS id,
       CASE WHEN l.order_id IS NULL THEN o.order_no ELSE l.order_no END AS order_no,
       CASE WHEN l.order_id IS NULL THEN o.customer_id ELSE l.customer_id END AS customer_id,
       CASE WHEN l.order_id IS NULL THEN o.status ELSE l.status END AS status,
       CASE WHEN l.order_id IS NULL THEN o.order_date ELSE l.order_date END AS order_date,
       CASE WHEN o.id IS NULL THEN 'THB' ELSE o.currency END AS currency,
       CASE WHEN l.order_id IS NULL THEN o.total_amount ELSE l.total_amount END AS total_amount
FROM orders o FULL OUTER JOIN latest l ON o.id = l.order_id
