WITH s AS (SELECT DISTINCT * FROM subscriptions),
plans(plan_id, plan_name, price) AS (
  VALUES (0, 'trial', NULL), (1, 'basic monthly', 9.90), (2, 'pro monthly', 19.90), (3, 'pro annual', 199.00), (4, 'churn', NULL)
)
, r AS (
  SELECT *, coalesce(lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) - 1, DATE '2020-12-31') AS end_date FROM s
),
paid AS (SELECT * FROM r WHERE plan_id IN (1, 2, 3) AND start_date <= DATE '2020-12-31'),
pay AS (
  SELECT customer_id, plan_id, start_date AS payment_date FROM paid
  UNION ALL
  SELECT customer_id, plan_id, CAST(start_date + to_months(CAST(k AS INTEGER)) AS DATE) AS payment_date
  FROM paid, range(1, 40) t(k)
  WHERE plan_id IN (1, 2) AND CAST(start_date + to_months(CAST(k AS INTEGER)) AS DATE) <= end_date
),
o AS (
  SELECT pay.*, p.plan_name, CAST(p.price AS DECIMAL(5,2)) AS price,
    lag(pay.plan_id) OVER w AS prev_plan, lag(CAST(p.price AS DECIMAL(5,2))) OVER w AS prev_price,
    row_number() OVER w AS payment_order
  FROM pay JOIN plans p USING (plan_id)
  WHERE pay.payment_date <= DATE '2020-12-31'
  WINDOW w AS (PARTITION BY pay.customer_id ORDER BY pay.payment_date, pay.plan_id)
)
SELECT customer_id, plan_id, plan_name, payment_date,
  CAST(CASE WHEN plan_id IN (2, 3) AND prev_plan = 1 THEN price - prev_price ELSE price END AS DECIMAL(5,2)) AS amount,
  CAST(payment_order AS INTEGER) AS payment_order
FROM o
