WITH changes AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions),
cohorts AS (
    SELECT customer_id, CAST(date_trunc('month', min(start_date)) AS DATE) AS cohort_month
    FROM changes WHERE plan_id IN (1, 2, 3) GROUP BY customer_id
),
months AS (
    SELECT CAST(unnest(generate_series(min(date_trunc('month', start_date)), max(date_trunc('month', start_date)), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM changes
),
ends AS (
    SELECT c.cohort_month, m.month, c.customer_id, arg_max(s.plan_id, (s.start_date, s.plan_id)) AS plan_id
    FROM cohorts c JOIN months m ON m.month >= c.cohort_month
    JOIN changes s ON s.customer_id = c.customer_id AND s.start_date < m.month + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT cohort_month, month, count(*) AS customers, count(*) FILTER (plan_id IN (1, 2, 3)) AS paying,
       CAST(round(CAST(100 * count(*) FILTER (plan_id IN (1, 2, 3)) AS DECIMAL(18, 6)) / count(*), 2) AS DECIMAL(5, 2)) AS retention
FROM ends GROUP BY cohort_month, month
