WITH net AS (
  SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS txn_month,
    sum(CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE -txn_amount END)::BIGINT AS net_deposits
  FROM customer_transactions WHERE txn_type IN ('deposit', 'purchase', 'withdrawal') GROUP BY 1, 2)
SELECT customer_id, txn_month, net_deposits,
  (net_deposits + coalesce(lag(net_deposits) OVER (PARTITION BY customer_id ORDER BY txn_month), 0))::BIGINT AS closing_balance
FROM net
