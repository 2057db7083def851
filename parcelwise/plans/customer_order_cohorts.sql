-- Customer retention by month of first order.
WITH o AS (SELECT DISTINCT customer_id, date_trunc('month', created_on)::DATE AS m FROM orders_order
           WHERE customer_id IS NOT NULL AND draft_order = false),
f AS (SELECT customer_id, min(m) AS cohort_month FROM o GROUP BY customer_id),
z AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month)
SELECT f.cohort_month, CAST(datediff('month', f.cohort_month, o.m) AS INTEGER) AS month_offset,
       count(DISTINCT o.customer_id) AS customers, any_value(z.cohort_size) AS cohort_size
FROM o JOIN f USING (customer_id) JOIN z USING (cohort_month) GROUP BY 1, 2
