-- Distinct non-null visit dates per customer.
SELECT customer_id, CAST(count(DISTINCT order_date) AS BIGINT) AS visit_days
FROM diner_sales
GROUP BY customer_id
