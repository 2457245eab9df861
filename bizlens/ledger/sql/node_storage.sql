WITH signed AS (
    SELECT customer_id, txn_date, CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE -txn_amount END AS amount
    FROM customer_transactions WHERE txn_type IN ('deposit', 'purchase', 'withdrawal')
),
days AS (
    SELECT CAST(unnest(generate_series(min(txn_date), max(txn_date), INTERVAL 1 DAY)) AS DATE) AS day FROM signed
),
present AS (
    SELECT DISTINCT d.day, n.region_id, n.node_id, n.customer_id
    FROM days d JOIN customer_nodes n ON d.day BETWEEN n.start_date AND n.end_date
),
balances AS (
    SELECT customer_id, txn_date, sum(sum(amount)) OVER (PARTITION BY customer_id ORDER BY txn_date) AS balance
    FROM signed GROUP BY customer_id, txn_date
)
SELECT p.day, p.region_id, p.node_id, count(*) AS customers, CAST(sum(greatest(coalesce(b.balance, 0), 0)) AS BIGINT) AS storage
FROM present p ASOF LEFT JOIN balances b ON b.customer_id = p.customer_id AND b.txn_date <= p.day
GROUP BY ALL
