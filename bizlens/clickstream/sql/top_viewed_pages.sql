WITH ev AS (SELECT DISTINCT * FROM web_events),
v AS (SELECT page_id, count(*) AS views FROM ev WHERE event_type = 1 GROUP BY page_id)
SELECT p.page_name, coalesce(v.views, 0)::BIGINT AS views
FROM page_hierarchy p LEFT JOIN v USING (page_id)
ORDER BY 2 DESC, p.page_id
LIMIT 3
