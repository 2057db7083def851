-- Normalised rider keys known to only one system.
WITH e AS (
  SELECT k, count(*) AS n FROM (
    SELECT upper(trim(driver_uid)) AS k FROM sale_order UNION ALL
    SELECT upper(trim(driver_uid)) FROM driver_payout UNION ALL
    SELECT upper(trim(driver_uid)) FROM driver_batch_payout_lines) WHERE k IS NOT NULL AND k <> '' AND k <> 'NONE'
  GROUP BY k),
d AS (SELECT DISTINCT upper(trim(rider_key)) AS k FROM rider_riderregistration
      WHERE upper(trim(rider_key)) IS NOT NULL AND upper(trim(rider_key)) NOT IN ('', 'NONE'))
SELECT coalesce(e.k, d.k) AS rider_key, e.k IS NOT NULL AS in_erp, d.k IS NOT NULL AS in_dms, coalesce(e.n, 0) AS erp_rows
FROM e FULL OUTER JOIN d ON e.k = d.k WHERE (e.k IS NULL) <> (d.k IS NULL)
