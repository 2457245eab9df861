WITH cells AS (
    SELECT 'web_events' AS table_name, * FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM web_events) ON COLUMNS(*) INTO NAME column_name VALUE value)
    UNION ALL SELECT 'web_users' AS table_name, * FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM web_users) ON COLUMNS(*) INTO NAME column_name VALUE value)
    UNION ALL SELECT 'page_hierarchy' AS table_name, * FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM page_hierarchy) ON COLUMNS(*) INTO NAME column_name VALUE value)
    UNION ALL SELECT 'campaign_identifier' AS table_name, * FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM campaign_identifier) ON COLUMNS(*) INTO NAME column_name VALUE value)
    UNION ALL SELECT 'customer_orders' AS table_name, * FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM customer_orders) ON COLUMNS(*) INTO NAME column_name VALUE value)
    UNION ALL SELECT 'runner_orders' AS table_name, * FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM runner_orders) ON COLUMNS(*) INTO NAME column_name VALUE value)
    UNION ALL SELECT 'pizza_recipes' AS table_name, * FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM pizza_recipes) ON COLUMNS(*) INTO NAME column_name VALUE value)
    UNION ALL SELECT 'pizza_toppings' AS table_name, * FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM pizza_toppings) ON COLUMNS(*) INTO NAME column_name VALUE value)
    UNION ALL SELECT 'subscriptions' AS table_name, * FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM subscriptions) ON COLUMNS(*) INTO NAME column_name VALUE value)
    UNION ALL SELECT 'customer_nodes' AS table_name, * FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM customer_nodes) ON COLUMNS(*) INTO NAME column_name VALUE value)
    UNION ALL SELECT 'customer_transactions' AS table_name, * FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM customer_transactions) ON COLUMNS(*) INTO NAME column_name VALUE value)
    UNION ALL SELECT 'weekly_sales' AS table_name, * FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM weekly_sales) ON COLUMNS(*) INTO NAME column_name VALUE value)
),
columns AS (
    SELECT 'web_events' AS table_name, column_name FROM (DESCRIBE web_events)
    UNION ALL SELECT 'web_users' AS table_name, column_name FROM (DESCRIBE web_users)
    UNION ALL SELECT 'page_hierarchy' AS table_name, column_name FROM (DESCRIBE page_hierarchy)
    UNION ALL SELECT 'campaign_identifier' AS table_name, column_name FROM (DESCRIBE campaign_identifier)
    UNION ALL SELECT 'customer_orders' AS table_name, column_name FROM (DESCRIBE customer_orders)
    UNION ALL SELECT 'runner_orders' AS table_name, column_name FROM (DESCRIBE runner_orders)
    UNION ALL SELECT 'pizza_recipes' AS table_name, column_name FROM (DESCRIBE pizza_recipes)
    UNION ALL SELECT 'pizza_toppings' AS table_name, column_name FROM (DESCRIBE pizza_toppings)
    UNION ALL SELECT 'subscriptions' AS table_name, column_name FROM (DESCRIBE subscriptions)
    UNION ALL SELECT 'customer_nodes' AS table_name, column_name FROM (DESCRIBE customer_nodes)
    UNION ALL SELECT 'customer_transactions' AS table_name, column_name FROM (DESCRIBE customer_transactions)
    UNION ALL SELECT 'weekly_sales' AS table_name, column_name FROM (DESCRIBE weekly_sales)
),
sizes AS (
    SELECT 'web_events' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM web_events)) AS different FROM web_events
    UNION ALL SELECT 'web_users' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM web_users)) AS different FROM web_users
    UNION ALL SELECT 'page_hierarchy' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM page_hierarchy)) AS different FROM page_hierarchy
    UNION ALL SELECT 'campaign_identifier' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM campaign_identifier)) AS different FROM campaign_identifier
    UNION ALL SELECT 'customer_orders' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_orders)) AS different FROM customer_orders
    UNION ALL SELECT 'runner_orders' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM runner_orders)) AS different FROM runner_orders
    UNION ALL SELECT 'pizza_recipes' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM pizza_recipes)) AS different FROM pizza_recipes
    UNION ALL SELECT 'pizza_toppings' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM pizza_toppings)) AS different FROM pizza_toppings
    UNION ALL SELECT 'subscriptions' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM subscriptions)) AS different FROM subscriptions
    UNION ALL SELECT 'customer_nodes' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_nodes)) AS different FROM customer_nodes
    UNION ALL SELECT 'customer_transactions' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_transactions)) AS different FROM customer_transactions
    UNION ALL SELECT 'weekly_sales' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM weekly_sales)) AS different FROM weekly_sales
),
links (table_name, column_name, other) AS (
    VALUES ('web_events', 'cookie_id', 'web_users'), ('web_events', 'page_id', 'page_hierarchy'),
           ('customer_orders', 'order_id', 'runner_orders'), ('runner_orders', 'order_id', 'customer_orders'),
           ('customer_orders', 'pizza_id', 'pizza_recipes'), ('customer_transactions', 'customer_id', 'customer_nodes')
),
unmatched AS (
    SELECT l.table_name, l.column_name, count(c.value) AS n
    FROM links l LEFT JOIN (
        SELECT c.* FROM cells c JOIN links l USING (table_name, column_name)
        ANTI JOIN cells o ON o.table_name = l.other AND o.column_name = c.column_name AND o.value = c.value
    ) c USING (table_name, column_name)
    GROUP BY ALL
),
counts AS (
    SELECT table_name, column_name, count(*) AS present, count(*) FILTER (value IN ('', 'null')) AS blank, count(DISTINCT value) AS different_values
    FROM cells GROUP BY ALL
)
SELECT table_name, column_name, row_count, row_count - different AS repeated_rows, row_count - coalesce(present, 0) AS null_values,
       coalesce(blank, 0) AS blank_values, coalesce(different_values, 0) AS distinct_values, n AS unmatched_rows
FROM columns JOIN sizes USING (table_name) LEFT JOIN counts USING (table_name, column_name) LEFT JOIN unmatched USING (table_name, column_name)
