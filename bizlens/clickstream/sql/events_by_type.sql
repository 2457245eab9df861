WITH ev AS (SELECT DISTINCT * FROM web_events),
names(event_type, event_name) AS (
  VALUES (1, 'Page View'), (2, 'Add to Cart'), (3, 'Purchase'), (4, 'Ad Impression'), (5, 'Ad Click')
)
SELECT n.event_name, count(*)::BIGINT AS number_events
FROM ev JOIN names n USING (event_type)
GROUP BY n.event_name
