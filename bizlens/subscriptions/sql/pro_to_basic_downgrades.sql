WITH s AS (SELECT DISTINCT * FROM subscriptions),
plans(plan_id, plan_name, price) AS (
  VALUES (0, 'trial', NULL), (1, 'basic monthly', 9.90), (2, 'pro monthly', 19.90), (3, 'pro annual', 199.00), (4, 'churn', NULL)
)
SELECT count(DISTINCT b.customer_id)::BIGINT AS customers_downgraded
FROM s b JOIN s p ON b.customer_id = p.customer_id AND p.plan_id = 2 AND p.start_date < b.start_date
WHERE b.plan_id = 1 AND year(b.start_date) = 2020
