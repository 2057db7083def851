-- Each payout line in its latest version, with its version count.
SELECT id, batch_payout_id, driver_uid, payment_state, total_payout, write_date,
       count(*) OVER (PARTITION BY id) AS versions
FROM driver_batch_payout_lines QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1
