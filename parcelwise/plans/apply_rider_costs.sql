-- Rider registrations after a first load with payout rates copied onto matching riders.
WITH a AS (
WITH d AS (
  SELECT CASE WHEN l.driver_uid IN ('', 'None') THEN NULL ELSE l.driver_uid END AS rider_id,
         l.total_payout, w.hours, w.distance
  FROM driver_batch_payout_lines l JOIN driver_batch_payout b ON l.batch_payout_id = b.id
  LEFT JOIN (SELECT batch_payout_id, driver_uid, sum(worked_hours) AS hours, sum(total_distance) AS distance
             FROM driver_payout GROUP BY ALL) w
    ON w.batch_payout_id = b.id AND w.driver_uid = l.driver_uid
  WHERE b.from_date >= DATE '2025-02-01' AND b.from_date <= DATE '2025-06-30'
    AND b.create_date > TIMESTAMP '2025-02-01 00:00:00'
),
g AS (
  SELECT rider_id, sum(total_payout) AS p, sum(distance) AS dist, sum(hours) AS h
  FROM d WHERE total_payout IS NOT NULL AND distance IS NOT NULL AND hours IS NOT NULL GROUP BY rider_id
)
SELECT rider_id,
  CASE WHEN dist = 0 THEN NULL ELSE sign(p) * sign(dist) * ((2 * abs(CAST(p * 10000 AS HUGEINT)) * 100 + abs(CAST(dist * 10000 AS HUGEINT)))
       // (2 * abs(CAST(dist * 10000 AS HUGEINT)))) / 100.0 END AS avg_cost_per_distance,
  CASE WHEN h = 0 THEN NULL ELSE sign(p) * sign(h) * ((2 * abs(CAST(p * 10000 AS HUGEINT)) * 100 + abs(CAST(h * 10000 AS HUGEINT)))
       // (2 * abs(CAST(h * 10000 AS HUGEINT)))) / 100.0 END AS avg_cost_per_hr
FROM g

), g AS (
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

)
SELECT g.id, g.rider_id, a.avg_cost_per_distance, a.avg_cost_per_hr
FROM g LEFT JOIN a ON a.rider_id = g.rider_id
