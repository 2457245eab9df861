WITH s AS (SELECT DISTINCT * FROM subscriptions),
plans(plan_id, plan_name, price) AS (
  VALUES (0, 'trial', NULL), (1, 'basic monthly', 9.90), (2, 'pro monthly', 19.90), (3, 'pro annual', 199.00), (4, 'churn', NULL)
)
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month_starting, count(*)::BIGINT AS plan_starts FROM s GROUP BY 1
