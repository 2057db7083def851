-- Distinct delivery orders per region, day and status.
SELECT o.region_id, CAST(o.created_on AS DATE) AS day,
       CASE o.order_status WHEN 1 THEN 'New' WHEN 2 THEN 'Accepted' WHEN 3 THEN 'Picked up' WHEN 4 THEN 'Delivered'
         WHEN 5 THEN 'Cancelled' WHEN 6 THEN 'Undelivered' WHEN 7 THEN 'Returned to warehouse'
         WHEN 8 THEN 'Returned to sender' WHEN 9 THEN 'Returned to another address' WHEN 10 THEN 'Scheduled' END AS status,
       any_value(r.region_name) AS region_name, count(DISTINCT o.id) AS orders
FROM orders_order o LEFT JOIN orders_regions r ON r.id = o.region_id
WHERE o.draft_order = false AND o.region_id IS NOT NULL AND o.region_id <> 7
GROUP BY ALL
