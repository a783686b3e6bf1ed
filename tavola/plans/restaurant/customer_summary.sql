-- One profile row per customer of the sales table.
WITH m AS (
  SELECT customer_id, min(join_date) AS join_date FROM diner_members
  WHERE customer_id IS NOT NULL AND join_date IS NOT NULL GROUP BY customer_id
), p AS (
  SELECT s.customer_id,
         CAST(count(*) AS BIGINT) AS items,
         CAST(count(DISTINCT s.order_date) AS BIGINT) AS visit_days,
         CAST(sum(d.price) AS BIGINT) AS total_spent,
         CAST(sum(d.price * 10 * CASE WHEN s.product_id = 1 THEN 2 ELSE 1 END) AS BIGINT) AS points
  FROM diner_sales s LEFT JOIN diner_menu d ON s.product_id = d.product_id
  GROUP BY s.customer_id
)
SELECT p.customer_id, p.items, p.visit_days, p.total_spent, p.points,
       m.join_date IS NOT NULL AS is_member, m.join_date
FROM p LEFT JOIN m ON p.customer_id = m.customer_id
