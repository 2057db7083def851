-- Sale orders per rider employee and order day.
SELECT driver_id, CAST(date_order AS DATE) AS order_day, count(*) AS order_count FROM sale_order
WHERE date_order >= TIMESTAMP '2025-02-01 00:00:00' AND date_order <= TIMESTAMP '2025-06-30 23:59:59' GROUP BY ALL
