WITH ev AS (SELECT DISTINCT * FROM web_events),
v AS (SELECT visit_id, bool_or(event_type = 3) AS p FROM ev GROUP BY visit_id),
c AS (SELECT count(*) FILTER (WHERE p) AS n, count(*) AS d FROM v)
SELECT CAST(CAST((20000 * n + d) // (2 * d) AS DOUBLE) / 100 AS DECIMAL(5,2)) AS percentage_purchase_visits FROM c
