-- Top five riders by delivered orders per region and week.
WITH c AS (
  SELECT region_id, date_trunc('week', create_date)::DATE AS week, driver_uid, count(DISTINCT id) AS delivered
  FROM sale_order WHERE order_status_id = 4 AND driver_uid IS NOT NULL AND region_id IS NOT NULL GROUP BY ALL)
SELECT region_id, week, CAST(row_number() OVER (PARTITION BY region_id, week ORDER BY delivered DESC, driver_uid) AS INTEGER) AS rank,
       driver_uid, delivered
FROM c QUALIFY rank <= 5
