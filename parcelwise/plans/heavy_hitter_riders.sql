-- Riders with at least one percent of distinct sale orders (exact counts).
WITH d AS (SELECT DISTINCT id, driver_uid FROM sale_order WHERE driver_uid IS NOT NULL),
c AS (SELECT driver_uid, count(*) AS orders FROM d GROUP BY driver_uid)
SELECT driver_uid, orders, orders::DOUBLE / (SELECT count(*) FROM d) AS share FROM c
WHERE orders::DOUBLE / (SELECT count(*) FROM d) >= 0.01
