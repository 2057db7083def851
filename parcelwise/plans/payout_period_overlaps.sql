-- Current lines whose batch period overlaps another line of the same payee (pairwise statement).
WITH cur AS (SELECT c.id, c.driver_uid, b.from_date, b.to_date FROM driver_batch_payout_lines c
             JOIN driver_batch_payout b ON b.id = c.batch_payout_id
             WHERE c.driver_uid IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY c.write_date DESC) = 1)
SELECT a.id, a.driver_uid, count(*) AS overlapping_lines,
       max(datediff('day', greatest(a.from_date, o.from_date), least(a.to_date, o.to_date)) + 1)::INTEGER AS max_overlap_days
FROM cur a JOIN cur o ON a.driver_uid = o.driver_uid AND a.id <> o.id
 AND a.from_date <= o.to_date AND o.from_date <= a.to_date
GROUP BY a.id, a.driver_uid
