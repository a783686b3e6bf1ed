-- Total amount each customer spent on dishes that are on the menu.
SELECT s.customer_id, CAST(sum(m.price) AS BIGINT) AS total_spent
FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id
GROUP BY s.customer_id
