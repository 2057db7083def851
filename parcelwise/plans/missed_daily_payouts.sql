-- Payouts whose date is not after the latest one that earlier nightly loads had seen.
WITH p AS (SELECT DISTINCT ON (id) id, driver_uid, date, create_date, total_payout FROM driver_payout),
m AS (SELECT p.id, max(q.date) AS latest FROM p JOIN p q ON q.create_date < date_trunc('day', p.create_date) GROUP BY ALL)
SELECT p.*, greatest(m.latest, DATE '2025-02-01') AS mark
FROM p JOIN m USING (id) WHERE p.date > DATE '2025-02-01' AND p.date <= m.latest
