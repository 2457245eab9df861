WITH l AS (SELECT end_date - start_date AS len FROM customer_nodes WHERE end_date <> DATE '9999-12-31')
SELECT CAST(CAST((200 * sum(len) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS DECIMAL(10,2)) AS avg_days FROM l
