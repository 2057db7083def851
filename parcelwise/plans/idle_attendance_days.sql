-- Attended days with and without orders per delivery executive.
WITH c AS (
  SELECT driver_id, CAST(date_order AS DATE) AS d, count(*) AS n FROM sale_order
  WHERE date_order >= TIMESTAMP '2025-02-01 00:00:00' AND date_order <= TIMESTAMP '2025-06-30 23:59:59' GROUP BY ALL),
a AS (
  SELECT a.employee_id, coalesce(c.n, 0) AS n FROM hr_attendance a JOIN hr_employee e ON e.id = a.employee_id
  JOIN driver_vehicle_category v ON v.id = e.vehicle_category_id JOIN sales_region r ON r.id = a.region_id
  LEFT JOIN c ON c.driver_id = a.employee_id AND c.d = a.date
  WHERE a.date >= DATE '2025-02-01' AND a.date <= DATE '2025-06-30' AND a.employee_code IS NOT NULL
    AND a.region_id IS NOT NULL AND e.job_title = 'Delivery Executive' AND e.employee_status = 'active')
SELECT employee_id, count(*) AS attended_rows, count(*) FILTER (WHERE n = 0) AS idle_rows,
       (count(*) FILTER (WHERE n = 0))::DOUBLE / count(*) AS idle_share, sum(n) AS orders
FROM a GROUP BY employee_id
