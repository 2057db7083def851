-- Sale orders created more than an hour before the latest order with a smaller id.
WITH d AS (SELECT DISTINCT id, create_date FROM sale_order),
p AS (SELECT id, create_date, max(create_date) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM d)
SELECT id, create_date, prior_max, floor(epoch_us(prior_max) / 1e6 - epoch_us(create_date) / 1e6)::BIGINT AS lateness_seconds
FROM p WHERE epoch_us(prior_max) - epoch_us(create_date) > 3600000000
