-- Daily payouts per rider and day, each payout id once.
SELECT driver_uid, date, count(*) AS payout_rows, sum(no_of_orders) AS orders, sum(total_payout) AS total_payout,
       sum(worked_hours) AS worked_hours, sum(total_distance) AS total_distance
FROM (SELECT DISTINCT * FROM driver_payout) GROUP BY driver_uid, date
