-- Dishes bought on the same visit, against what chance would give.
WITH v AS (SELECT DISTINCT customer_id, order_date, product_id, product_name FROM diner_sales JOIN diner_menu USING (product_id)
           WHERE customer_id <> 'GUEST' AND order_date IS NOT NULL),
t AS (SELECT count(*) AS visits FROM (SELECT DISTINCT customer_id, order_date FROM v)),
d AS (SELECT product_id, count(*) AS visits FROM v GROUP BY product_id),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, a.product_name AS name_a, b.product_name AS name_b,
             count(*) AS visits_together
      FROM v a JOIN v b ON a.customer_id = b.customer_id AND a.order_date = b.order_date AND a.product_id < b.product_id
      GROUP BY ALL)
SELECT product_a, product_b, name_a, name_b, visits_together, da.visits AS visits_a, db.visits AS visits_b,
       CAST(visits_together * t.visits AS DOUBLE) / (da.visits * db.visits) AS lift
FROM p JOIN d da ON da.product_id = product_a JOIN d db ON db.product_id = product_b, t
