-- Sale orders a first load writes: five-day look-back before the default start, demo regions dropped, sentinels nulled.
SELECT s.id, CASE WHEN s.name IN ('', 'None') THEN NULL ELSE s.name END AS erp_order_name, s.create_date, s.date_order,
       CASE WHEN s.driver_uid IN ('', 'None') THEN NULL ELSE s.driver_uid END AS driver_uid,
       CASE WHEN s.driver_rating IN ('', 'None') THEN NULL ELSE s.driver_rating END AS driver_rating,
       CASE WHEN s.customer_comment IN ('', 'None') THEN NULL ELSE s.customer_comment END AS customer_comment,
       s.region_id, CASE WHEN r.name IN ('', 'None') THEN NULL ELSE r.name END AS region_name, s.total_amount,
       CAST(NULL AS DECIMAL(18,2)) AS actual_order_cost, CAST(NULL AS DECIMAL(18,2)) AS estimated_order_cost
FROM sale_order s LEFT JOIN sales_region r ON r.id = s.region_id
WHERE s.create_date > TIMESTAMP '2025-01-27 00:00:00' AND s.create_date < TIMESTAMP '2025-06-30 23:59:59'
  AND s.region_id IS NOT NULL AND s.region_id NOT IN (150, 274)
