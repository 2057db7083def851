-- Current payout lines no daily payout of the same batch and rider supports.
WITH cur AS (SELECT * FROM driver_batch_payout_lines QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1)
SELECT id, batch_payout_id, driver_uid, total_payout FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM driver_payout p WHERE p.batch_payout_id = c.batch_payout_id AND p.driver_uid = c.driver_uid)
