WITH ev AS (SELECT DISTINCT * FROM web_events),
bought AS (SELECT visit_id FROM ev GROUP BY visit_id HAVING bool_or(event_type = 3)),
c AS (
  SELECT p.page_id, p.page_name,
         count(b.visit_id) FILTER (WHERE ev.event_type = 2) AS purchases
  FROM page_hierarchy p
  LEFT JOIN ev ON ev.page_id = p.page_id
  LEFT JOIN bought b ON b.visit_id = ev.visit_id
  WHERE p.product_id IS NOT NULL
  GROUP BY p.page_id, p.page_name
)
SELECT page_name AS product, purchases::BIGINT AS purchases
FROM c ORDER BY purchases DESC, page_id LIMIT 3
