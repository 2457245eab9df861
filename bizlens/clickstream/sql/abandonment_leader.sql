WITH ev AS (SELECT DISTINCT * FROM web_events),
bought AS (SELECT visit_id FROM ev GROUP BY visit_id HAVING bool_or(event_type = 3)),
flagged AS (
  SELECT ev.page_id, ev.event_type, b.visit_id IS NOT NULL AS purchased
  FROM ev LEFT JOIN bought b USING (visit_id)
),
funnel AS (
  SELECT p.page_id, p.page_name AS product,
         count(f.page_id) FILTER (WHERE f.event_type = 1) AS views,
         count(f.page_id) FILTER (WHERE f.event_type = 2) AS carted,
         count(f.page_id) FILTER (WHERE f.event_type = 2 AND NOT f.purchased) AS abandoned,
         count(f.page_id) FILTER (WHERE f.event_type = 2 AND f.purchased) AS purchases
  FROM page_hierarchy p LEFT JOIN flagged f ON f.page_id = p.page_id
  WHERE p.product_id IS NOT NULL
  GROUP BY p.page_id, p.page_name
),
best AS (
  SELECT product, abandoned AS n, carted AS d
  FROM funnel WHERE carted > 0
  ORDER BY abandoned::DOUBLE / carted DESC, page_id
  LIMIT 1
)
SELECT product, CAST(CAST((20000 * n + d) // (2 * d) AS DOUBLE) / 100 AS DECIMAL(5,2)) AS abandon_percentage
FROM best
