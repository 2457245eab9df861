WITH e AS (SELECT DISTINCT visit_id, sequence_number, cookie_id, page_id, event_type, event_time FROM web_events),
u AS (SELECT DISTINCT cookie_id, user_id FROM web_users)
SELECT e.visit_id, e.sequence_number, e.cookie_id, u.user_id, e.page_id, p.page_name, p.product_id, e.event_type,
       CASE e.event_type WHEN 1 THEN 'Page View' WHEN 2 THEN 'Add to Cart' WHEN 3 THEN 'Purchase'
                         WHEN 4 THEN 'Ad Impression' WHEN 5 THEN 'Ad Click' END AS event_name,
       e.event_time
FROM e LEFT JOIN u USING (cookie_id) LEFT JOIN page_hierarchy p ON p.page_id = e.page_id
