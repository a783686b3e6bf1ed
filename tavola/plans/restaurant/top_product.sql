-- The menu dish with the most sales rows, ties to the lowest product_id.
SELECT s.product_id, m.product_name, CAST(count(*) AS BIGINT) AS purchases
FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id
GROUP BY s.product_id, m.product_name
ORDER BY purchases DESC, s.product_id
LIMIT 1
