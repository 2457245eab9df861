WITH ev AS (SELECT DISTINCT * FROM web_events),
bought AS (SELECT visit_id FROM ev GROUP BY visit_id HAVING bool_or(event_type = 3)),
flagged AS (
  SELECT ev.page_id, ev.event_type, b.visit_id IS NOT NULL AS purchased
  FROM ev LEFT JOIN bought b USING (visit_id)
)
SELECT p.product_category,
       count(f.page_id) FILTER (WHERE f.event_type = 1)::BIGINT AS views,
       count(f.page_id) FILTER (WHERE f.event_type = 2)::BIGINT AS carted,
       count(f.page_id) FILTER (WHERE f.event_type = 2 AND NOT f.purchased)::BIGINT AS abandoned,
       count(f.page_id) FILTER (WHERE f.event_type = 2 AND f.purchased)::BIGINT AS purchases
FROM page_hierarchy p LEFT JOIN flagged f ON f.page_id = p.page_id
WHERE p.product_id IS NOT NULL AND p.product_category IS NOT NULL
GROUP BY p.product_category
