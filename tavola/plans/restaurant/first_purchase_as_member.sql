-- First menu dish bought on or after the earliest join date of each member.
WITH m AS (
  SELECT customer_id, min(join_date) AS join_date FROM diner_members
  WHERE customer_id IS NOT NULL AND join_date IS NOT NULL GROUP BY customer_id
), ranked AS (
  SELECT s.customer_id, m.join_date, s.order_date, s.product_id, d.product_name,
         row_number() OVER (PARTITION BY s.customer_id ORDER BY s.order_date, s.product_id) AS rn
  FROM diner_sales s
  JOIN m ON s.customer_id = m.customer_id
  JOIN diner_menu d ON s.product_id = d.product_id
  WHERE s.order_date >= m.join_date
)
SELECT customer_id, join_date, order_date, product_id, product_name FROM ranked WHERE rn = 1
