-- Customers scored 1 to 5 by how many others are strictly better.
WITH s AS (SELECT * FROM diner_sales WHERE customer_id <> 'GUEST' AND order_date IS NOT NULL),
c AS (SELECT customer_id, max(order_date) AS last_date, count(DISTINCT order_date) AS visit_days,
             coalesce(sum(price), 0) AS total_spent
      FROM s LEFT JOIN diner_menu USING (product_id) GROUP BY customer_id),
n AS (SELECT count(*) AS n, max(last_date) AS latest FROM c)
SELECT customer_id, CAST(latest - last_date AS INTEGER) AS recency_days, visit_days, CAST(total_spent AS BIGINT) AS total_spent,
       CAST(5 - 5 * (rank() OVER (ORDER BY last_date DESC) - 1) // n AS INTEGER) AS recency_score,
       CAST(5 - 5 * (rank() OVER (ORDER BY visit_days DESC) - 1) // n AS INTEGER) AS frequency_score,
       CAST(5 - 5 * (rank() OVER (ORDER BY total_spent DESC) - 1) // n AS INTEGER) AS spend_score
FROM c, n
