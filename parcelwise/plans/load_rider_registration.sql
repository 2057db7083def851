-- Rider registrations a first load writes, with decoded enums and empty rate columns.
SELECT g.id, CASE WHEN g.name IN ('', 'None') THEN NULL ELSE g.name END AS rider_name,
       CASE WHEN g.rider_key IN ('', 'None') THEN NULL ELSE g.rider_key END AS rider_id,
       CASE WHEN g.rider_status IN ('', 'None') THEN NULL ELSE g.rider_status END AS rider_reg_status,
       g.created_on, g.region_id, CASE WHEN r.region_name IN ('', 'None') THEN NULL ELSE r.region_name END AS region_name,
       CASE g.vehicle_category WHEN 1 THEN '2-wheeler' WHEN 2 THEN '3-wheeler' WHEN 3 THEN '4-wheeler'
         ELSE CAST(g.vehicle_category AS VARCHAR) END AS vehicle_category,
       CASE g.de_category WHEN 1 THEN 'LIVE' WHEN 2 THEN 'DEDICATED' ELSE 'UNKNOWN' END AS de_category,
       CASE g.delivery_mode WHEN 1 THEN 'HYPERLOCAL' WHEN 2 THEN 'COURIER' ELSE 'UNKNOWN' END AS delivery_mode,
       g.cash_in_hand, CAST(NULL AS DECIMAL(18,2)) AS avg_cost_per_distance, CAST(NULL AS DECIMAL(18,2)) AS avg_cost_per_hr
FROM rider_riderregistration g LEFT JOIN orders_regions r ON r.id = g.region_id
WHERE g.created_on > TIMESTAMP '2025-02-01 00:00:00'
