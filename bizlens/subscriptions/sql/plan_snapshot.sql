WITH s AS (SELECT DISTINCT * FROM subscriptions),
plans(plan_id, plan_name, price) AS (
  VALUES (0, 'trial', NULL), (1, 'basic monthly', 9.90), (2, 'pro monthly', 19.90), (3, 'pro annual', 199.00), (4, 'churn', NULL)
)
, r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC) AS rn FROM s WHERE start_date <= DATE '2020-12-31'),
cur AS (SELECT plan_id, count(*) AS c FROM r WHERE rn = 1 GROUP BY plan_id),
tot AS (SELECT sum(c) AS t FROM cur)
SELECT p.plan_name, coalesce(cur.c, 0)::BIGINT AS customer_count,
  CAST(CAST((20000 * coalesce(cur.c, 0) + tot.t) // (2 * tot.t) AS DOUBLE) / 100 AS DECIMAL(5,2)) AS customer_percentage
FROM plans p LEFT JOIN cur USING (plan_id) CROSS JOIN tot
