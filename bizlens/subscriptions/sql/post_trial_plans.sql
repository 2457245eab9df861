WITH s AS (SELECT DISTINCT * FROM subscriptions),
plans(plan_id, plan_name, price) AS (
  VALUES (0, 'trial', NULL), (1, 'basic monthly', 9.90), (2, 'pro monthly', 19.90), (3, 'pro annual', 199.00), (4, 'churn', NULL)
)
, r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS rn FROM s),
n AS (SELECT count(DISTINCT customer_id) AS n FROM s)
SELECT p.plan_name, count(*)::BIGINT AS customer_number,
  CAST(CAST((2000 * count(*) + min(n.n)) // (2 * min(n.n)) AS DOUBLE) / 10 AS DECIMAL(4,1)) AS customer_percentage
FROM r JOIN plans p USING (plan_id) CROSS JOIN n WHERE r.rn = 2 AND r.plan_id IN (1, 2, 3) GROUP BY p.plan_name
