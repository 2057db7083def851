-- Monthly earnings per payee from current lines of batches not rejected.
WITH cur AS (SELECT * FROM driver_batch_payout_lines QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1)
SELECT c.driver_uid, date_trunc('month', b.from_date)::DATE AS month, count(*) AS lines, sum(c.daily_payout_amount) AS daily,
       sum(c.incentive_amount) AS incentive, sum(c.deduction_amount) AS deduction, sum(c.tds_amount) AS tds,
       sum(c.total_payout) AS net
FROM cur c JOIN driver_batch_payout b ON b.id = c.batch_payout_id
WHERE b.is_reject IS NOT TRUE GROUP BY 1, 2
