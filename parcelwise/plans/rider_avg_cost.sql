-- Per-rider payout rates per distance and per worked hour over a first load of payout details.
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
