-- Zones a first load writes: created after the default start, deleted ones included, sentinels nulled.
SELECT z.id, CASE WHEN z.name IN ('', 'None') THEN NULL ELSE z.name END AS zone_name,
       CASE WHEN z.coordinates IN ('', 'None') THEN NULL ELSE z.coordinates END AS coordinates, z.region_id,
       CASE WHEN r.region_name IN ('', 'None') THEN NULL ELSE r.region_name END AS region_name, z.created_at, z.deleted
FROM orders_zone z LEFT JOIN orders_regions r ON r.id = z.region_id
WHERE z.created_at > TIMESTAMP '2025-02-01 00:00:00'
