WITH s AS (SELECT DISTINCT * FROM subscriptions),
plans(plan_id, plan_name, price) AS (
  VALUES (0, 'trial', NULL), (1, 'basic monthly', 9.90), (2, 'pro monthly', 19.90), (3, 'pro annual', 199.00), (4, 'churn', NULL)
)
, g AS (
  SELECT customer_id, min(start_date) FILTER (WHERE plan_id = 3) - min(start_date) AS gap
  FROM s GROUP BY customer_id HAVING count(*) FILTER (WHERE plan_id = 3) > 0
)
SELECT CAST((2 * sum(gap) + count(*)) // (2 * count(*)) AS DECIMAL(6,0)) AS average_days_to_annual FROM g
