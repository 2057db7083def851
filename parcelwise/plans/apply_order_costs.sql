-- Sale orders after a first load and cost write-back: costs where order id and rider match.
WITH c AS (
WITH s AS (
  SELECT id, CASE WHEN name IN ('', 'None') THEN NULL ELSE name END AS order_name,
         CASE WHEN driver_uid IN ('', 'None') THEN NULL ELSE driver_uid END AS driver_uid, create_date
  FROM sale_order
  WHERE create_date > TIMESTAMP '2025-01-27 00:00:00' AND create_date < TIMESTAMP '2025-06-30 23:59:59'
    AND region_id IS NOT NULL AND region_id NOT IN (150, 274)
),
d AS (
  SELECT CASE WHEN l.driver_uid IN ('', 'None') THEN NULL ELSE l.driver_uid END AS rider_id,
         b.from_date, b.to_date, l.order_qty AS no_of_orders, l.total_payout
  FROM driver_batch_payout_lines l JOIN driver_batch_payout b ON l.batch_payout_id = b.id
  WHERE b.from_date >= DATE '2025-02-01' AND b.from_date <= DATE '2025-06-30'
    AND b.create_date > TIMESTAMP '2025-02-01 00:00:00'
),
mark AS (SELECT date_trunc('second', max(create_date)) AS m FROM s),
o AS (
  SELECT id, order_name, driver_uid, create_date, count(*) AS copies
  FROM s, mark WHERE create_date >= TIMESTAMP '2025-02-01 00:00:00' AND create_date <= mark.m
  GROUP BY ALL
),
p AS (
  SELECT o.id, sum(d.no_of_orders) AS n, sum(d.total_payout) AS pay
  FROM o JOIN d ON d.rider_id = o.driver_uid
   AND CAST(d.from_date AS TIMESTAMP) <= o.create_date AND o.create_date <= CAST(d.to_date AS TIMESTAMP)
  GROUP BY o.id
),
t AS (SELECT rider_id, sum(no_of_orders) AS n, sum(total_payout) AS pay FROM d GROUP BY rider_id),
j AS (
  SELECT o.id, o.order_name, o.driver_uid, o.create_date,
         coalesce(p.n * o.copies, 0) AS pn, coalesce(p.pay * o.copies, 0) AS ppay,
         coalesce(t.pay, 0) AS tpay, coalesce(t.n, 0) AS tn
  FROM o LEFT JOIN p ON p.id = o.id LEFT JOIN t ON t.rider_id = o.driver_uid
)
SELECT id AS order_id, order_name, driver_uid AS rider_id, create_date AS order_create_date,
       pn AS total_orders_in_payout_period, ppay AS total_payout_in_payout_period,
       tpay AS total_payout_rider_till_date, tn AS total_orders_rider_till_date,
       CASE WHEN pn = 0 THEN 0 ELSE sign(ppay) * sign(pn)
         * ((2 * abs(CAST(ppay * 10000 AS HUGEINT)) + 100 * abs(pn)) // (200 * abs(pn))) / 100.0 END AS actual_order_cost,
       CASE WHEN tn = 0 THEN 0 ELSE sign(tpay) * sign(tn)
         * ((2 * abs(CAST(tpay * 10000 AS HUGEINT)) + 100 * abs(tn)) // (200 * abs(tn))) / 100.0 END AS estimate_order_cost
FROM j

), s AS (
SELECT s.id, CASE WHEN s.name IN ('', 'None') THEN NULL ELSE s.name END AS erp_order_name, s.create_date, s.date_order,
       CASE WHEN s.driver_uid IN ('', 'None') THEN NULL ELSE s.driver_uid END AS driver_uid,
       CASE WHEN s.driver_rating IN ('', 'None') THEN NULL ELSE s.driver_rating END AS driver_rating,
       CASE WHEN s.customer_comment IN ('', 'None') THEN NULL ELSE s.customer_comment END AS customer_comment,
       s.region_id, CASE WHEN r.name IN ('', 'None') THEN NULL ELSE r.name END AS region_name, s.total_amount,
       CAST(NULL AS DECIMAL(18,2)) AS actual_order_cost, CAST(NULL AS DECIMAL(18,2)) AS estimated_order_cost
FROM sale_order s LEFT JOIN sales_region r ON r.id = s.region_id
WHERE s.create_date > TIMESTAMP '2025-01-27 00:00:00' AND s.create_date < TIMESTAMP '2025-06-30 23:59:59'
  AND s.region_id IS NOT NULL AND s.region_id NOT IN (150, 274)

)
SELECT s.id, s.driver_uid, s.create_date,
       CASE WHEN c.order_id IS NOT NULL THEN c.actual_order_cost END AS actual_order_cost,
       CASE WHEN c.order_id IS NOT NULL THEN c.estimate_order_cost END AS estimated_order_cost
FROM s LEFT JOIN c ON c.order_id = s.id AND c.rider_id = s.driver_uid
