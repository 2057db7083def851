-- Sale orders a run with a mid-April mark re-reads.
SELECT id, name, driver_uid, region_id, create_date FROM sale_order
WHERE create_date > TIMESTAMP '2025-04-05 00:00:00' AND create_date < TIMESTAMP '2025-04-20 23:59:59'
