WITH t AS (
  SELECT customer_id, txn_date::DATE AS day, CASE txn_type WHEN 'deposit' THEN txn_amount ELSE -txn_amount END AS amount
  FROM customer_transactions WHERE txn_type IN ('deposit', 'purchase', 'withdrawal')
),
ends AS (SELECT date_trunc('month', min(day))::DATE AS low, date_trunc('month', max(day))::DATE AS high FROM t),
days AS (SELECT unnest(generate_series(low - INTERVAL 31 DAY, high + INTERVAL 1 MONTH - INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS day FROM ends),
net AS (SELECT customer_id, day, sum(amount) AS amount FROM t GROUP BY ALL),
balances AS (
  SELECT c.customer_id, d.day, sum(coalesce(n.amount, 0)) OVER (PARTITION BY c.customer_id ORDER BY d.day) AS balance
  FROM (SELECT DISTINCT customer_id FROM t) c CROSS JOIN days d LEFT JOIN net n ON n.customer_id = c.customer_id AND n.day = d.day
),
months AS (SELECT unnest(generate_series(low, high, INTERVAL 1 MONTH))::DATE AS month FROM ends),
own AS (
  SELECT m.month, b.customer_id,
         greatest(0, sum(balance) FILTER (day = m.month - 1)) AS l,
         greatest(0, sum(balance) FILTER (day BETWEEN m.month - 30 AND m.month - 1)) AS s,
         greatest(0, max(balance) FILTER (day >= m.month)) AS p
  FROM months m JOIN balances b ON b.day BETWEEN m.month - 30 AND last_day(m.month) GROUP BY ALL
)
SELECT month, sum(l)::BIGINT AS by_last_balance, (((2 * sum(s)::HUGEINT * 100 + 30) // 60) / 100.0)::DECIMAL(28, 2) AS by_mean_balance, sum(p)::BIGINT AS by_peak_balance
FROM own GROUP BY month
