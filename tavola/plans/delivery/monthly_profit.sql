-- Per month of the order's earliest time: delivered orders, revenue, pay and profit.
WITH d AS (
  SELECT order_id,
         TRY_CAST(NULLIF(regexp_replace(distance, '[A-Za-z\s]+', '', 'g'), '') AS DECIMAL(12,3)) AS distance_km
  FROM pizza_deliveries
  WHERE try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') IS NOT NULL
), o AS (
  SELECT order_id, sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END) AS revenue, min(order_time) AS order_time
  FROM pizza_lines GROUP BY order_id
)
SELECT CAST(date_trunc('month', o.order_time) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS delivered_orders, CAST(sum(o.revenue) AS BIGINT) AS revenue,
       CAST(round(0.30 * sum(d.distance_km), 2) AS DOUBLE) AS courier_pay,
       CAST(round(sum(o.revenue) - 0.30 * sum(d.distance_km), 2) AS DOUBLE) AS profit
FROM o JOIN d ON o.order_id = d.order_id
WHERE o.order_time IS NOT NULL
GROUP BY 1
