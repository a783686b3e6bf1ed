-- Earliest join date per customer over enrolment rows that have both id and date.
SELECT customer_id, min(join_date) AS join_date
FROM diner_members
WHERE customer_id IS NOT NULL AND join_date IS NOT NULL
GROUP BY customer_id
