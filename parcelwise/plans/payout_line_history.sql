-- Every distinct version of each payout line with the interval it was current.
WITH v AS (SELECT DISTINCT id, write_date, batch_payout_id, driver_uid, payment_state, total_payout
           FROM driver_batch_payout_lines)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY write_date) AS INTEGER) AS version, batch_payout_id,
       driver_uid, payment_state, total_payout, write_date AS valid_from,
       lead(write_date) OVER (PARTITION BY id ORDER BY write_date) AS valid_to
FROM v
