-- Customers of each month, and those of them with an order in any earlier month.
WITH o AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_time) AS DATE) AS month FROM pizza_lines WHERE order_time IS NOT NULL)
SELECT month, count(customer_id) AS customers,
       count(CASE WHEN EXISTS (SELECT 1 FROM o AS e WHERE e.customer_id = o.customer_id AND e.month < o.month) THEN 1 END) AS repeat_customers,
       CAST(round(CAST(100 * count(CASE WHEN EXISTS (SELECT 1 FROM o AS e WHERE e.customer_id = o.customer_id AND e.month < o.month) THEN 1 END) AS DECIMAL(18, 6))
                  / nullif(count(customer_id), 0), 2) AS DOUBLE) AS repeat_pct
FROM o GROUP BY month
