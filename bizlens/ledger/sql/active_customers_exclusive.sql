WITH c AS (
  SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS month,
    count(*) FILTER (WHERE txn_type = 'deposit') AS d, count(*) FILTER (WHERE txn_type = 'purchase') AS p,
    count(*) FILTER (WHERE txn_type = 'withdrawal') AS w
  FROM customer_transactions GROUP BY 1, 2)
SELECT month, count(*)::BIGINT AS customers FROM c WHERE d >= 2 AND (p = 1) <> (w = 1) GROUP BY month
