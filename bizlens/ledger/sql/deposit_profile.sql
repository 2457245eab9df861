WITH c AS (SELECT customer_id, count(*) AS n, sum(txn_amount) AS a FROM customer_transactions WHERE txn_type = 'deposit' GROUP BY customer_id)
SELECT CAST(CAST((200 * sum(n) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS DECIMAL(10,2)) AS avg_deposits,
       CAST(CAST((200 * sum(a) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS DECIMAL(18,2)) AS avg_amount FROM c
