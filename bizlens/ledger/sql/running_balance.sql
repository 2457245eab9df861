WITH net AS (
  SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS txn_month,
    sum(CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE -txn_amount END)::BIGINT AS net_deposits
  FROM customer_transactions WHERE txn_type IN ('deposit', 'purchase', 'withdrawal') GROUP BY 1, 2),
last AS (SELECT CAST(date_trunc('month', max(txn_date)) AS DATE) AS m FROM customer_transactions),
firsts AS (SELECT customer_id, CAST(date_trunc('month', min(txn_date)) AS DATE) AS f FROM customer_transactions GROUP BY customer_id),
spine AS (SELECT customer_id, CAST(unnest(generate_series(f, m, INTERVAL 1 MONTH)) AS DATE) AS txn_month FROM firsts, last)
SELECT s.customer_id, CAST(last_day(s.txn_month) AS DATE) AS month_end, coalesce(n.net_deposits, 0)::BIGINT AS net_change,
  sum(coalesce(n.net_deposits, 0)) OVER (PARTITION BY s.customer_id ORDER BY s.txn_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS balance
FROM spine s LEFT JOIN net n USING (customer_id, txn_month)
