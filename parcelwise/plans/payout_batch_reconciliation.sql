-- Batch headers against their current lines.
WITH cur AS (SELECT * FROM driver_batch_payout_lines QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1),
s AS (SELECT batch_payout_id, sum(total_payout) AS t, count(*) AS n FROM cur GROUP BY batch_payout_id)
SELECT b.id AS batch_payout_id, b.total_amount AS header_total, b.line_count AS header_lines,
       coalesce(s.t, 0) AS lines_total, coalesce(s.n, 0) AS lines, b.total_amount - coalesce(s.t, 0) AS difference,
       coalesce(b.total_amount - coalesce(s.t, 0) = 0 AND coalesce(s.n, 0) = b.line_count, false) AS matches
FROM driver_batch_payout b LEFT JOIN s ON s.batch_payout_id = b.id
