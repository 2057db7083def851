-- Order keys carried by more than one order id.
SELECT order_key, count(DISTINCT id) AS ids, min(created_on) AS first_created_on, max(created_on) AS last_created_on
FROM orders_order GROUP BY order_key HAVING count(DISTINCT id) > 1
