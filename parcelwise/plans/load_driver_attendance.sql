-- Attendance of active delivery executives with weekday, that day's order count and idle label.
WITH c AS (
  SELECT driver_id, CAST(date_order AS DATE) AS d, count(*) AS n FROM sale_order
  WHERE date_order >= TIMESTAMP '2025-02-01 00:00:00' AND date_order <= TIMESTAMP '2025-06-30 23:59:59'
  GROUP BY ALL
)
SELECT a.id, a.date, rpad(dayname(a.date), 9, ' ') AS day_name, a.region_id, r.name AS region, a.employee_id,
       a.employee_code, e.name AS employee_name, e.job_title, e.employee_status, e.vehicle_category_id,
       v.code AS vehicle_category_code, v.name AS vehicle_category_name, a.worked_hours,
       coalesce(c.n, 0) AS no_of_orders, CASE WHEN c.n IS NULL THEN 'No Orders' ELSE 'Has Orders' END AS order_status
FROM hr_attendance a JOIN hr_employee e ON e.id = a.employee_id
JOIN driver_vehicle_category v ON v.id = e.vehicle_category_id
JOIN sales_region r ON r.id = a.region_id
LEFT JOIN c ON c.driver_id = a.employee_id AND c.d = a.date
WHERE a.date >= DATE '2025-02-01' AND a.date <= DATE '2025-06-30' AND a.employee_code IS NOT NULL
  AND a.region_id IS NOT NULL AND e.job_title = 'Delivery Executive' AND e.employee_status = 'active'
