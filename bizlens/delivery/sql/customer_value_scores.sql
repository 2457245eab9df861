WITH delivered AS (
    SELECT order_id FROM runner_orders WHERE cancellation IS NULL OR cancellation IN ('', 'null')
),
customers AS (
    SELECT customer_id, max(order_time) AS last_order, count(DISTINCT order_id) AS orders,
           CAST(sum(CASE WHEN pizza_id = 2 THEN 10 ELSE 12 END) AS BIGINT) AS spent
    FROM customer_orders WHERE order_id IN (SELECT order_id FROM delivered) GROUP BY customer_id
)
SELECT customer_id, last_order, orders, spent,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM customers
