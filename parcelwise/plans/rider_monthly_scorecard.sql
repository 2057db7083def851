-- Attendance, deliveries and pay per rider key and month.
WITH payouts AS (
  SELECT DISTINCT ON (id) *, CASE WHEN upper(trim(driver_uid)) NOT IN ('', 'NONE') THEN upper(trim(driver_uid)) END AS k
  FROM driver_payout),
employees AS (
  SELECT employee_id, k FROM (SELECT employee_id, k, count(*) AS n FROM payouts WHERE k IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY n DESC, k) = 1),
riders AS (
  SELECT id, CASE WHEN upper(trim(rider_key)) NOT IN ('', 'NONE') THEN upper(trim(rider_key)) END AS k
  FROM rider_riderregistration),
facts AS (
  SELECT e.k, a.date AS day, 'a' AS kind, a.worked_hours AS amount
  FROM (SELECT DISTINCT ON (id) * FROM hr_attendance) a JOIN employees e USING (employee_id)
  UNION ALL
  SELECT r.k, o.created_on, 'd', 1 FROM (SELECT DISTINCT ON (id) * FROM orders_order) o JOIN riders r ON r.id = o.rider_id
  WHERE NOT o.draft_order AND o.order_status = 4
  UNION ALL
  SELECT k, date, 'p', total_payout FROM payouts)
SELECT k AS rider_key, CAST(date_trunc('month', day) AS DATE) AS month,
       sum(amount) FILTER (kind = 'a') AS attended_hours, count(*) FILTER (kind = 'd') AS deliveries,
       sum(amount) FILTER (kind = 'p') AS payout
FROM facts WHERE k IS NOT NULL GROUP BY ALL
