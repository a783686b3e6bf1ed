-- Distinct visit days per member, month and period relative to the earliest join date.
WITH m AS (
  SELECT customer_id, min(join_date) AS join_date FROM diner_members
  WHERE customer_id IS NOT NULL AND join_date IS NOT NULL GROUP BY customer_id
), d AS (
  SELECT DISTINCT customer_id, order_date FROM diner_sales WHERE order_date IS NOT NULL
)
SELECT d.customer_id, CAST(date_trunc('month', d.order_date) AS DATE) AS month,
       CASE WHEN d.order_date < m.join_date THEN 'before' ELSE 'after' END AS period,
       CAST(count(*) AS BIGINT) AS visit_days
FROM d JOIN m ON d.customer_id = m.customer_id
GROUP BY 1, 2, 3
