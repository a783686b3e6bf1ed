-- Customers by month of first visit that buy again so many months later.
WITH v AS (SELECT customer_id, order_date FROM diner_sales WHERE customer_id <> 'GUEST' AND order_date IS NOT NULL),
f AS (SELECT customer_id, date_trunc('month', min(order_date)) AS cohort FROM v GROUP BY customer_id),
n AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort)
SELECT CAST(f.cohort AS DATE) AS cohort_month, CAST(date_diff('month', f.cohort, v.order_date) AS INTEGER) AS months_after,
       any_value(n.cohort_size) AS cohort_size, count(DISTINCT v.customer_id) AS customers,
       CAST(round(CAST(100 * count(DISTINCT v.customer_id) AS DECIMAL(18, 6)) / any_value(n.cohort_size), 2) AS DOUBLE) AS retained_pct
FROM v JOIN f USING (customer_id) JOIN n USING (cohort) GROUP BY 1, 2
