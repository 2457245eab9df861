WITH s AS (SELECT DISTINCT * FROM subscriptions),
plans(plan_id, plan_name, price) AS (
  VALUES (0, 'trial', NULL), (1, 'basic monthly', 9.90), (2, 'pro monthly', 19.90), (3, 'pro annual', 199.00), (4, 'churn', NULL)
)
, c AS (SELECT count(DISTINCT customer_id) AS n, count(DISTINCT customer_id) FILTER (WHERE plan_id = 4) AS k FROM s)
SELECT n::BIGINT AS customer_count, k::BIGINT AS churned_customers, CAST(CAST((2000 * k + n) // (2 * n) AS DOUBLE) / 10 AS DECIMAL(4,1)) AS percentage_churned FROM c
