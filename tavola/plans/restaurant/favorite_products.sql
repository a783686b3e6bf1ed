-- Every dish a customer bought as often as their most bought one.
WITH counts AS (
  SELECT customer_id, product_id, count(*) AS purchases
  FROM diner_sales WHERE product_id IS NOT NULL
  GROUP BY customer_id, product_id
)
SELECT c.customer_id, c.product_id, CAST(c.purchases AS BIGINT) AS purchases
FROM counts c
JOIN (SELECT customer_id, max(purchases) AS top FROM counts GROUP BY customer_id) t
  ON c.customer_id = t.customer_id AND c.purchases = t.top
