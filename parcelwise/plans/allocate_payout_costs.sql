-- Payouts per rider and pay period, spread over the period's orders in units of 0.0001.
WITH lines AS (
  SELECT id, arg_max(batch_payout_id, write_date) AS batch_payout_id, arg_max(driver_uid, write_date) AS driver_uid,
         arg_max(total_payout, write_date) AS total_payout
  FROM (SELECT DISTINCT id, write_date, batch_payout_id, coalesce(driver_uid, chr(0)) AS driver_uid,
               coalesce(total_payout, -99999999999999) AS total_payout FROM driver_batch_payout_lines)
  GROUP BY id),
periods AS (
  SELECT nullif(l.driver_uid, chr(0)) AS driver_uid, b.from_date, b.to_date, sum(l.total_payout) AS payout
  FROM lines l JOIN driver_batch_payout b ON b.id = l.batch_payout_id
  WHERE l.total_payout <> -99999999999999 GROUP BY ALL),
orders AS (SELECT DISTINCT id, driver_uid, CAST(create_date AS DATE) AS day FROM sale_order
           WHERE region_id NOT IN (150, 274)),
placed AS (
  SELECT p.*, o.id AS order_id, CAST(abs(payout) * 10000 AS BIGINT) AS units,
         row_number() OVER (PARTITION BY p.driver_uid, from_date, to_date ORDER BY o.id) AS place,
         count(*) OVER (PARTITION BY p.driver_uid, from_date, to_date) AS n
  FROM periods p LEFT JOIN orders o ON o.driver_uid = p.driver_uid AND o.day BETWEEN p.from_date AND p.to_date)
SELECT driver_uid, from_date, to_date, order_id,
       sign(payout) * (units // n + CASE WHEN place <= units % n THEN 1 ELSE 0 END) / 10000.0 AS cost
FROM placed
