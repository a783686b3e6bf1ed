-- Kaplan-Meier estimate of the time until the next visit.
WITH v AS (SELECT DISTINCT customer_id, order_date AS d FROM diner_sales WHERE customer_id <> 'GUEST' AND order_date IS NOT NULL),
n AS (SELECT d, lead(d) OVER (PARTITION BY customer_id ORDER BY d) AS next FROM v),
w AS (SELECT coalesce(next, (SELECT max(d) FROM v)) - d AS days, next IS NOT NULL AS back FROM n),
r AS (SELECT days, count(*) AS visits, count(*) FILTER (back) AS returned FROM w GROUP BY days),
a AS (SELECT days, returned, sum(visits) OVER (ORDER BY days DESC) AS at_risk FROM r),
c AS (SELECT days, at_risk, returned, 1 - product(1 - returned / at_risk) OVER (ORDER BY days) AS returned_share FROM a)
SELECT CAST(days AS INT) AS days, CAST(at_risk AS BIGINT) AS at_risk, returned, returned_share FROM c WHERE returned > 0
