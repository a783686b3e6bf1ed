-- Earliest dated sale of a menu dish per customer, ties to the lowest product_id.
WITH ranked AS (
  SELECT s.customer_id, s.order_date, s.product_id, m.product_name,
         row_number() OVER (PARTITION BY s.customer_id ORDER BY s.order_date, s.product_id) AS rn
  FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id
  WHERE s.order_date IS NOT NULL
)
SELECT customer_id, order_date, product_id, product_name FROM ranked WHERE rn = 1
