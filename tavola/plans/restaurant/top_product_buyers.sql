-- Purchases of the best-selling menu dish per customer.
WITH best AS (
  SELECT s.product_id
  FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id
  GROUP BY s.product_id
  ORDER BY count(*) DESC, s.product_id
  LIMIT 1
)
SELECT s.customer_id, s.product_id, CAST(count(*) AS BIGINT) AS purchases
FROM diner_sales s JOIN best b ON s.product_id = b.product_id
GROUP BY s.customer_id, s.product_id
