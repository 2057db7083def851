-- Monthly payout per kilometre and per hour for each rider.
WITH g AS (
  SELECT driver_uid, date_trunc('month', date)::DATE AS month, sum(total_payout) AS p, sum(total_distance) AS d,
         sum(worked_hours) AS h
  FROM (SELECT DISTINCT * FROM driver_payout)
  WHERE total_payout IS NOT NULL AND total_distance IS NOT NULL AND worked_hours IS NOT NULL GROUP BY ALL)
SELECT driver_uid, month,
  CASE WHEN d = 0 THEN NULL ELSE sign(p) * sign(d) * ((2 * abs(CAST(p * 10000 AS HUGEINT)) * 100 + abs(CAST(d * 10000 AS HUGEINT)))
       // (2 * abs(CAST(d * 10000 AS HUGEINT)))) / 100.0 END AS cost_per_km,
  CASE WHEN h = 0 THEN NULL ELSE sign(p) * sign(h) * ((2 * abs(CAST(p * 10000 AS HUGEINT)) * 100 + abs(CAST(h * 10000 AS HUGEINT)))
       // (2 * abs(CAST(h * 10000 AS HUGEINT)))) / 100.0 END AS cost_per_hour
FROM g
