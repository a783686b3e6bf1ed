-- Items and spend of each member before the join date.
WITH m AS (
  SELECT customer_id, min(join_date) AS join_date FROM diner_members
  WHERE customer_id IS NOT NULL AND join_date IS NOT NULL GROUP BY customer_id
)
SELECT s.customer_id, CAST(count(*) AS BIGINT) AS items, CAST(sum(d.price) AS BIGINT) AS total_spent
FROM diner_sales s
JOIN m ON s.customer_id = m.customer_id
JOIN diner_menu d ON s.product_id = d.product_id
WHERE s.order_date < m.join_date
GROUP BY s.customer_id
