-- Items and spend before and from the join date, one row per member.
WITH m AS (
  SELECT customer_id, min(join_date) AS join_date FROM diner_members
  WHERE customer_id IS NOT NULL AND join_date IS NOT NULL GROUP BY customer_id
), s AS (
  SELECT s.customer_id, s.order_date, d.price
  FROM diner_sales s JOIN diner_menu d ON s.product_id = d.product_id
  WHERE s.order_date IS NOT NULL
)
SELECT m.customer_id,
       CAST(count(*) FILTER (WHERE s.order_date < m.join_date) AS BIGINT) AS items_before,
       CAST(sum(s.price) FILTER (WHERE s.order_date < m.join_date) AS BIGINT) AS spent_before,
       CAST(count(*) FILTER (WHERE s.order_date >= m.join_date) AS BIGINT) AS items_after,
       CAST(sum(s.price) FILTER (WHERE s.order_date >= m.join_date) AS BIGINT) AS spent_after
FROM m LEFT JOIN s ON s.customer_id = m.customer_id
GROUP BY m.customer_id
