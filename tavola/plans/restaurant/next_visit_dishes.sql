-- Dishes of the visit after one with a given dish.
WITH v AS (SELECT DISTINCT customer_id, order_date, product_id FROM diner_sales JOIN diner_menu USING (product_id)
           WHERE customer_id <> 'GUEST' AND order_date IS NOT NULL),
d AS (SELECT customer_id, order_date, lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS next_date
      FROM (SELECT DISTINCT customer_id, order_date FROM v)),
s AS (SELECT * FROM d WHERE next_date IS NOT NULL),
h AS (SELECT product_id, count(*) AS visits FROM s JOIN v USING (customer_id, order_date) GROUP BY ALL),
q AS (SELECT product_id, count(*) AS chosen FROM s JOIN v ON v.customer_id = s.customer_id AND v.order_date = s.next_date GROUP BY ALL),
p AS (SELECT a.product_id, b.product_id AS next_product_id, count(*) AS times
      FROM s JOIN v a USING (customer_id, order_date) JOIN v b ON b.customer_id = s.customer_id AND b.order_date = s.next_date GROUP BY ALL)
SELECT p.product_id, next_product_id, m.product_name, n.product_name AS next_product_name, times, visits,
       (times / visits) / (chosen / (SELECT count(*) FROM s)) AS lift
FROM p JOIN h USING (product_id) JOIN q ON q.product_id = next_product_id JOIN diner_menu m ON m.product_id = p.product_id JOIN diner_menu n ON n.product_id = next_product_id
