-- Monthly share of current line payouts in vendor batches.
WITH cur AS (SELECT * FROM driver_batch_payout_lines QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1),
g AS (SELECT date_trunc('month', b.from_date)::DATE AS month, sum(c.total_payout) FILTER (WHERE b.is_vendor_payout) AS v,
             sum(c.total_payout) AS t
      FROM cur c JOIN driver_batch_payout b ON b.id = c.batch_payout_id GROUP BY 1)
SELECT month, coalesce(v, 0) AS vendor_payout, coalesce(t, 0) AS total_payout, CASE WHEN coalesce(t, 0) = 0 THEN NULL ELSE coalesce(v, 0)::DOUBLE / t::DOUBLE END AS vendor_share
FROM g
