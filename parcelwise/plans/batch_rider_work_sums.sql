-- Worked hours and distance per payout batch and rider.
SELECT batch_payout_id, driver_uid, sum(worked_hours) AS worked_hours, sum(total_distance) AS total_distance, count(*) AS rows
FROM driver_payout GROUP BY ALL
