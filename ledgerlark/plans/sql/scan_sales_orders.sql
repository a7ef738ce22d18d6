-- Every stored order row, exact repeats included, values unchanged.
SELECT id, order_no, customer_id, status, order_date, currency, total_amount FROM sales_orders
