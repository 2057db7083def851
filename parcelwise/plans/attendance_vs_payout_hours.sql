-- Attended against paid hours per employee and day.
WITH a AS (SELECT employee_id, date, sum(worked_hours) AS h FROM hr_attendance WHERE employee_id IS NOT NULL GROUP BY ALL),
p AS (SELECT employee_id, date, sum(worked_hours) AS h FROM (SELECT DISTINCT * FROM driver_payout)
      WHERE employee_id IS NOT NULL GROUP BY ALL)
SELECT coalesce(a.employee_id, p.employee_id) AS employee_id, coalesce(a.date, p.date) AS date, a.h AS attended_hours,
       p.h AS paid_hours, a.h - p.h AS gap
FROM a FULL OUTER JOIN p ON a.employee_id = p.employee_id AND a.date = p.date
