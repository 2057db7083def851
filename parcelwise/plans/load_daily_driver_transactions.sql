-- Daily payouts a first load writes: the start day itself excluded, status renamed.
SELECT id, CASE WHEN driver_uid IN ('', 'None') THEN NULL ELSE driver_uid END AS driver_uid, employee_id, region_id,
       date, no_of_orders, batch_payout_id, total_payout, worked_hours, total_distance,
       CASE WHEN status IN ('', 'None') THEN NULL ELSE status END AS transaction_status, create_date
FROM driver_payout WHERE date > DATE '2025-02-01' AND date <= DATE '2025-06-30'
