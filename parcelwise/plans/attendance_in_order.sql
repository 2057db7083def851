-- Loaded attendance, numbered by date, region and id.
SELECT row_number() OVER (ORDER BY ha.date, ha.region_id, ha.id) AS position, ha.id, ha.date, ha.region_id,
       ha.employee_id, coalesce(c.n, 0) AS no_of_orders,
       CASE WHEN c.n IS NULL THEN 'No Orders' ELSE 'Has Orders' END AS order_status
FROM hr_attendance ha
JOIN hr_employee he ON he.id = ha.employee_id AND he.job_title = 'Delivery Executive' AND he.employee_status = 'active'
JOIN driver_vehicle_category vc ON vc.id = he.vehicle_category_id
JOIN sales_region rg ON rg.id = ha.region_id
LEFT JOIN (SELECT driver_id, CAST(date_order AS DATE) AS day, count(*) AS n FROM sale_order
           WHERE date_order BETWEEN TIMESTAMP '2025-02-01 00:00:00' AND TIMESTAMP '2025-06-30 23:59:59'
           GROUP BY ALL) c ON c.driver_id = ha.employee_id AND c.day = ha.date
WHERE ha.date BETWEEN DATE '2025-02-01' AND DATE '2025-06-30' AND ha.employee_code IS NOT NULL
