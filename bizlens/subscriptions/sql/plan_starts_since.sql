WITH s AS (SELECT DISTINCT * FROM subscriptions),
plans(plan_id, plan_name, price) AS (
  VALUES (0, 'trial', NULL), (1, 'basic monthly', 9.90), (2, 'pro monthly', 19.90), (3, 'pro annual', 199.00), (4, 'churn', NULL)
)
SELECT p.plan_name, count(*)::BIGINT AS customers FROM s JOIN plans p USING (plan_id) WHERE s.start_date >= DATE '2021-01-01' GROUP BY p.plan_name
