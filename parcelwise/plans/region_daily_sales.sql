-- Daily ERP sales per region, demo regions left out, each order id once.
SELECT s.region_id, CAST(s.create_date AS DATE) AS order_day, any_value(r.name) AS region_name, count(*) AS orders,
       count(*) FILTER (WHERE s.order_status_id = 4) AS delivered, sum(s.total_amount) AS total_amount,
       sum(s.discount_amount) AS discount_amount
FROM (SELECT DISTINCT * FROM sale_order) s LEFT JOIN sales_region r ON r.id = s.region_id
WHERE s.region_id IS NULL OR s.region_id NOT IN (150, 274)
GROUP BY s.region_id, CAST(s.create_date AS DATE)
