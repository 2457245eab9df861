WITH s AS (SELECT DISTINCT customer_id, plan_id, start_date::DATE AS d FROM subscriptions),
months AS (SELECT unnest(generate_series(date_trunc('month', min(d)), date_trunc('month', max(d)), INTERVAL 1 MONTH))::DATE AS month FROM s),
held AS (
  SELECT m.month, c.customer_id,
         max_by(s.plan_id, (s.d, s.plan_id)) FILTER (s.d < m.month) AS p0,
         max_by(s.plan_id, (s.d, s.plan_id)) FILTER (s.d <= last_day(m.month)) AS p1
  FROM months m CROSS JOIN (SELECT DISTINCT customer_id FROM s) c JOIN s USING (customer_id) GROUP BY ALL
),
v AS (
  SELECT month, CASE p0 WHEN 1 THEN 118.80 WHEN 2 THEN 238.80 WHEN 3 THEN 199.00 ELSE 0 END AS b,
         CASE p1 WHEN 1 THEN 118.80 WHEN 2 THEN 238.80 WHEN 3 THEN 199.00 ELSE 0 END AS a
  FROM held
)
SELECT month, sum(b)::DECIMAL(28, 2) AS opening, coalesce(sum(a) FILTER (b = 0), 0)::DECIMAL(28, 2) AS gained,
       coalesce(sum(a - b) FILTER (b > 0 AND a > b), 0)::DECIMAL(28, 2) AS expansion,
       coalesce(sum(b - a) FILTER (a > 0 AND a < b), 0)::DECIMAL(28, 2) AS contraction,
       coalesce(sum(b) FILTER (a = 0), 0)::DECIMAL(28, 2) AS lost, sum(a)::DECIMAL(28, 2) AS closing
FROM v GROUP BY month
