WITH e AS (
  SELECT DISTINCT w.visit_id, w.sequence_number, w.event_type, w.event_time, u.user_id, coalesce('u' || u.user_id, 'c' || w.cookie_id) AS person
  FROM web_events w LEFT JOIN (SELECT DISTINCT cookie_id, user_id FROM web_users) u USING (cookie_id)
  WHERE w.event_type IN (3, 5)
),
clicks AS (SELECT DISTINCT person, event_time AS click_time FROM e WHERE event_type = 5),
bought AS (SELECT visit_id, sequence_number, user_id, person, event_time AS purchase_time FROM e WHERE event_type = 3)
SELECT b.visit_id, b.sequence_number, b.user_id, b.purchase_time, c.click_time,
       (SELECT max_by(k.campaign_id, (k.start_date, k.campaign_id)) FROM campaign_identifier k
        WHERE c.click_time BETWEEN k.start_date AND k.end_date) AS campaign_id
FROM bought b ASOF LEFT JOIN clicks c ON b.person = c.person AND b.purchase_time >= c.click_time
