-- Rows per restaurant table, every row kept.
SELECT 'diner_sales' AS "table", CAST(count(*) AS BIGINT) AS rows FROM diner_sales
UNION ALL SELECT 'diner_menu', CAST(count(*) AS BIGINT) FROM diner_menu
UNION ALL SELECT 'diner_members', CAST(count(*) AS BIGINT) FROM diner_members
