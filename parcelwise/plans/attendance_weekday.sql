-- Blank-padded English weekday of every attendance date.
SELECT id, date, rpad(dayname(date), 9, ' ') AS day_name FROM hr_attendance
