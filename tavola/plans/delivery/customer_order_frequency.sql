-- Orders, pizzas, first and last order day and mean days between timed orders per customer.
WITH c AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS items,
         count(DISTINCT CASE WHEN order_time IS NOT NULL THEN order_id END) AS timed,
         min(CAST(order_time AS DATE)) AS first_day, max(CAST(order_time AS DATE)) AS last_day
  FROM pizza_lines GROUP BY customer_id
)
SELECT customer_id, CAST(orders AS BIGINT) AS orders, CAST(items AS BIGINT) AS items,
       first_day AS first_order_day, last_day AS last_order_day,
       CASE WHEN timed >= 2
            THEN CAST((200 * (last_day - first_day) + (timed - 1)) // (2 * (timed - 1)) AS DOUBLE) / 100
       END AS mean_days_between
FROM c
