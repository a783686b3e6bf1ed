-- Couriers per year and 7-day block from 1 January.
SELECT CAST(year(registration_date) AS INTEGER) AS year,
       CAST((dayofyear(registration_date) - 1) // 7 + 1 AS INTEGER) AS week_no,
       CAST(count(*) AS BIGINT) AS signups
FROM couriers WHERE registration_date IS NOT NULL
GROUP BY 1, 2
