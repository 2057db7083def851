-- Employee days that only one of attendance and daily payouts has.
WITH a AS (SELECT employee_id, date, sum(worked_hours) AS hours FROM hr_attendance
           WHERE employee_id IS NOT NULL GROUP BY ALL),
p AS (SELECT employee_id, date, sum(worked_hours) AS hours, sum(total_payout) AS payout
      FROM (SELECT DISTINCT ON (id) * FROM driver_payout) WHERE employee_id IS NOT NULL GROUP BY ALL)
SELECT employee_id, date, 'no payout' AS gap, hours AS worked_hours, NULL AS total_payout
FROM a ANTI JOIN p USING (employee_id, date)
UNION ALL
SELECT employee_id, date, 'no attendance', hours, payout FROM p ANTI JOIN a USING (employee_id, date)
