WITH s AS (SELECT DISTINCT * FROM subscriptions),
plans(plan_id, plan_name, price) AS (
  VALUES (0, 'trial', NULL), (1, 'basic monthly', 9.90), (2, 'pro monthly', 19.90), (3, 'pro annual', 199.00), (4, 'churn', NULL)
)
SELECT s.customer_id, s.plan_id, p.plan_name, s.start_date FROM s JOIN plans p USING (plan_id) WHERE s.customer_id IN (1, 2, 11, 13, 15, 16, 18, 19)
