WITH items AS (
  SELECT order_id, customer_id, pizza_id,
    CASE WHEN exclusions IN ('', 'null') THEN NULL
         ELSE list_transform(string_split(exclusions, ','), lambda x: CAST(trim(x) AS INTEGER)) END AS exclusions,
    CASE WHEN extras IN ('', 'null') THEN NULL
         ELSE list_transform(string_split(extras, ','), lambda x: CAST(trim(x) AS INTEGER)) END AS extras,
    order_time
  FROM customer_orders
),
orders AS (
  SELECT order_id, runner_id,
    CAST(strptime(CASE WHEN pickup_time IN ('', 'null') THEN NULL ELSE pickup_time END, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS pickup_time,
    CAST(NULLIF(regexp_replace(CASE WHEN distance IN ('', 'null') THEN NULL ELSE distance END, '[A-Za-z[:space:]]+', '', 'g'), '') AS DECIMAL(10,2)) AS distance,
    CAST(NULLIF(regexp_replace(CASE WHEN duration IN ('', 'null') THEN NULL ELSE duration END, '[A-Za-z[:space:]]+', '', 'g'), '') AS INTEGER) AS duration,
    CASE WHEN cancellation IN ('', 'null') THEN NULL ELSE cancellation END AS cancellation
  FROM runner_orders
),
delivered AS (SELECT * FROM orders WHERE cancellation IS NULL),
ditems AS (SELECT i.* FROM items i WHERE i.order_id IN (SELECT order_id FROM delivered))
SELECT * FROM items
