-- Status and payment labels of every delivery order.
SELECT id, order_status, payment_mode,
       CASE order_status WHEN 1 THEN 'New' WHEN 2 THEN 'Accepted' WHEN 3 THEN 'Picked up' WHEN 4 THEN 'Delivered'
         WHEN 5 THEN 'Cancelled' WHEN 6 THEN 'Undelivered' WHEN 7 THEN 'Returned to warehouse'
         WHEN 8 THEN 'Returned to sender' WHEN 9 THEN 'Returned to another address' WHEN 10 THEN 'Scheduled' END AS status,
       CASE payment_mode WHEN 1 THEN 'Cash on Pickup' WHEN 2 THEN 'Online' WHEN 3 THEN 'Cash on Delivery'
         WHEN 5 THEN 'Credit' WHEN 6 THEN 'Wallet' ELSE 'Unknown' END AS payment_label
FROM orders_order
