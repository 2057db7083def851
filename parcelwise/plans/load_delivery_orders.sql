-- Delivery orders a first load writes, with region name and decoded status and payment mode.
SELECT o.id, CASE WHEN o.order_key IN ('', 'None') THEN NULL ELSE o.order_key END AS order_key, o.created_on,
       o.rider_id, o.customer_id, o.region_id,
       CASE WHEN r.region_name IN ('', 'None') THEN NULL ELSE r.region_name END AS region_name,
       o.order_status AS order_status_id,
       CASE o.order_status WHEN 1 THEN 'New' WHEN 2 THEN 'Accepted' WHEN 3 THEN 'Picked up' WHEN 4 THEN 'Delivered'
         WHEN 5 THEN 'Cancelled' WHEN 6 THEN 'Undelivered' WHEN 7 THEN 'Returned to warehouse'
         WHEN 8 THEN 'Returned to sender' WHEN 9 THEN 'Returned to another address' WHEN 10 THEN 'Scheduled' END AS status,
       CASE o.payment_mode WHEN 1 THEN 'Cash on Pickup' WHEN 2 THEN 'Online' WHEN 3 THEN 'Cash on Delivery'
         WHEN 5 THEN 'Credit' WHEN 6 THEN 'Wallet' ELSE 'Unknown' END AS payment_mode,
       o.amount AS total_amount, o.parent_order_id_id AS original_order_id, o.processed_at AS moved_to_new_at,
       o.order_type AS type_of_order
FROM orders_order o LEFT JOIN orders_regions r ON r.id = o.region_id
WHERE o.created_on > TIMESTAMP '2025-02-01 00:00:00' AND o.created_on <= TIMESTAMP '2025-06-30 23:59:59'
  AND o.draft_order = false AND o.region_id IS NOT NULL AND o.region_id <> 7
