-- Delivery performance per DMS rider.
WITH o AS (SELECT DISTINCT * FROM orders_order WHERE rider_id IS NOT NULL AND draft_order = false),
s AS (SELECT rider_id, count(*) AS assigned, count(*) FILTER (WHERE order_status = 4) AS delivered,
             count(*) FILTER (WHERE order_status IN (7, 8, 9)) AS returned, avg(distance::DOUBLE) AS mean_distance
      FROM o GROUP BY rider_id)
SELECT s.rider_id, r.rider_key, s.assigned, s.delivered, s.returned, s.delivered::DOUBLE / s.assigned AS delivered_share,
       s.mean_distance
FROM s LEFT JOIN rider_riderregistration r ON r.id = s.rider_id
