WITH s AS (SELECT DISTINCT * FROM subscriptions),
plans(plan_id, plan_name, price) AS (
  VALUES (0, 'trial', NULL), (1, 'basic monthly', 9.90), (2, 'pro monthly', 19.90), (3, 'pro annual', 199.00), (4, 'churn', NULL)
)
SELECT count(DISTINCT customer_id)::BIGINT AS number_upgraded FROM s WHERE plan_id = 3 AND year(start_date) = 2020
