-- One current delivery order per order key.
WITH o AS (SELECT DISTINCT * FROM orders_order)
SELECT order_key, id, created_on, created_on_original, order_status, rider_id,
       count(*) OVER (PARTITION BY order_key) AS versions
FROM o QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY created_on DESC, id DESC) = 1
