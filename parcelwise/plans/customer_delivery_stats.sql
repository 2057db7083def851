-- Order statistics per DMS customer.
WITH o AS (SELECT DISTINCT * FROM orders_order WHERE draft_order = false),
s AS (SELECT customer_id, count(*) AS orders, count(*) FILTER (WHERE order_status = 4) AS delivered,
             count(*) FILTER (WHERE order_status = 5) AS cancelled, sum(order_amount) AS amount,
             min(created_on) AS first_order, max(created_on) AS last_order FROM o GROUP BY customer_id)
SELECT c.id AS customer_id, coalesce(s.orders, 0) AS orders, coalesce(s.delivered, 0) AS delivered,
       coalesce(s.cancelled, 0) AS cancelled, s.amount, s.first_order, s.last_order
FROM (SELECT DISTINCT id FROM customer_customer) c LEFT JOIN s ON s.customer_id = c.id
