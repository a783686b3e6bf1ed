-- Every menu sale of each member's last visit day before the join date (a bag).
WITH m AS (
  SELECT customer_id, min(join_date) AS join_date FROM diner_members
  WHERE customer_id IS NOT NULL AND join_date IS NOT NULL GROUP BY customer_id
), before AS (
  SELECT s.customer_id, s.order_date, s.product_id, d.product_name
  FROM diner_sales s
  JOIN m ON s.customer_id = m.customer_id
  JOIN diner_menu d ON s.product_id = d.product_id
  WHERE s.order_date < m.join_date
)
SELECT b.customer_id, b.order_date, b.product_id, b.product_name
FROM before b
JOIN (SELECT customer_id, max(order_date) AS last_day FROM before GROUP BY customer_id) l
  ON b.customer_id = l.customer_id AND b.order_date = l.last_day
