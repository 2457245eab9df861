WITH e AS (
  SELECT DISTINCT w.visit_id, w.sequence_number, w.page_id, w.event_type, w.event_time, coalesce('u' || u.user_id, 'c' || w.cookie_id) AS person
  FROM web_events w LEFT JOIN (SELECT DISTINCT cookie_id, user_id FROM web_users) u USING (cookie_id)
),
led AS (
  SELECT c.person, c.event_time, c.visit_id, c.sequence_number, arg_min(v.page_id, v.sequence_number) AS page_id
  FROM e c LEFT JOIN e v ON v.visit_id = c.visit_id AND v.event_type = 1 AND v.sequence_number > c.sequence_number
  WHERE c.event_type = 5 GROUP BY ALL
),
clicks AS (SELECT * FROM led QUALIFY row_number() OVER (PARTITION BY person, event_time ORDER BY visit_id DESC, sequence_number DESC) = 1),
bought AS (SELECT person, event_time FROM e WHERE event_type = 3),
credited AS (SELECT c.page_id FROM bought b ASOF JOIN clicks c ON b.person = c.person AND b.event_time >= c.event_time)
SELECT c.page_id, p.page_name, count(*) AS purchases
FROM credited c LEFT JOIN page_hierarchy p ON p.page_id = c.page_id GROUP BY ALL
