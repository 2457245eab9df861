WITH orders AS (
  SELECT order_id, runner_id,
    CAST(strptime(CASE WHEN pickup_time IN ('', 'null') THEN NULL ELSE pickup_time END, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS pickup_time,
    CAST(NULLIF(regexp_replace(CASE WHEN distance IN ('', 'null') THEN NULL ELSE distance END, '[A-Za-z[:space:]]+', '', 'g'), '') AS DECIMAL(10,2)) AS distance,
    CAST(NULLIF(regexp_replace(CASE WHEN duration IN ('', 'null') THEN NULL ELSE duration END, '[A-Za-z[:space:]]+', '', 'g'), '') AS INTEGER) AS duration,
    CASE WHEN cancellation IN ('', 'null') THEN NULL ELSE cancellation END AS cancellation
  FROM runner_orders
),
runs AS (
  SELECT pickup_time AS s, pickup_time + to_minutes(duration) AS e FROM orders
  WHERE cancellation IS NULL AND pickup_time IS NOT NULL AND duration > 0
),
days AS (SELECT DISTINCT unnest(generate_series(date_trunc('day', s), date_trunc('day', e - INTERVAL 1 SECOND), INTERVAL 1 DAY)) AS day FROM runs),
moments AS (
  SELECT day, day AS t FROM days
  UNION SELECT date_trunc('day', s), s FROM runs
),
steps AS (SELECT s AS t, 1 AS n FROM runs UNION ALL SELECT e, -1 FROM runs),
net AS (SELECT t, sum(n) AS n FROM steps GROUP BY t),
total AS (SELECT t, sum(n) OVER (ORDER BY t) AS n FROM net),
held AS (SELECT m.day, m.t, coalesce(k.n, 0) AS n FROM moments m ASOF LEFT JOIN total k ON m.t >= k.t)
SELECT day::DATE AS day, max(n)::BIGINT AS peak, arg_min(t, (-n, t)) AS peak_time FROM held GROUP BY day
