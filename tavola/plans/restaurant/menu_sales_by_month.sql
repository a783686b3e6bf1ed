-- Purchases, revenue and distinct buyers per month and menu dish.
SELECT CAST(date_trunc('month', s.order_date) AS DATE) AS month, s.product_id, d.product_name,
       CAST(count(*) AS BIGINT) AS purchases, CAST(sum(d.price) AS BIGINT) AS revenue,
       CAST(count(DISTINCT s.customer_id) AS BIGINT) AS buyers
FROM diner_sales s JOIN diner_menu d ON s.product_id = d.product_id
WHERE s.order_date IS NOT NULL
GROUP BY 1, 2, 3
