-- Ten points per unit spent, dish 1 earning double.
SELECT s.customer_id,
       CAST(sum(m.price * 10 * CASE WHEN s.product_id = 1 THEN 2 ELSE 1 END) AS BIGINT) AS points
FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id
GROUP BY s.customer_id
