WITH ev AS (SELECT DISTINCT * FROM web_events)
SELECT p.product_category,
       count(*) FILTER (WHERE ev.event_type = 1)::BIGINT AS views,
       count(*) FILTER (WHERE ev.event_type = 2)::BIGINT AS cart_adds
FROM page_hierarchy p LEFT JOIN ev ON ev.page_id = p.page_id
WHERE p.product_category IS NOT NULL
GROUP BY p.product_category
