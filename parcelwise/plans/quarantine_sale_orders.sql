-- Every sale order row with the first rule it fails.
WITH n AS (SELECT id, driver_uid, region_id, row_number() OVER (PARTITION BY id) AS copy FROM sale_order),
r AS (SELECT n.*, CASE WHEN copy > 1 THEN 'repeated_row'
                       WHEN driver_uid IS NULL OR driver_uid IN ('', 'None') THEN 'no_rider'
                       WHEN region_id IN (150, 274) THEN 'demo_region'
                       WHEN region_id IS NULL THEN 'no_region'
                       WHEN region_id NOT IN (SELECT id FROM sales_region) THEN 'unknown_region' END AS reason FROM n)
SELECT id, driver_uid, region_id, reason IS NOT NULL AS quarantined, reason FROM r
