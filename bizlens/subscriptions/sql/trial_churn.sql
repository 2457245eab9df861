WITH s AS (SELECT DISTINCT * FROM subscriptions),
plans(plan_id, plan_name, price) AS (
  VALUES (0, 'trial', NULL), (1, 'basic monthly', 9.90), (2, 'pro monthly', 19.90), (3, 'pro annual', 199.00), (4, 'churn', NULL)
)
, hit AS (
  SELECT DISTINCT c.customer_id FROM s c JOIN s t ON c.customer_id = t.customer_id
  WHERE c.plan_id = 4 AND t.plan_id = 0 AND c.start_date >= t.start_date AND c.start_date <= t.start_date + 7
), n AS (SELECT count(DISTINCT customer_id) AS n FROM s), k AS (SELECT count(*) AS k FROM hit)
SELECT k::BIGINT AS churned_customers, CAST((200 * k + n) // (2 * n) AS DECIMAL(3,0)) AS percentage_churned FROM n, k
