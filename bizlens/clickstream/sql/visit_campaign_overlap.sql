WITH ev AS (SELECT DISTINCT visit_id, sequence_number, event_time FROM web_events),
total AS (SELECT visit_id, count(*) AS events FROM ev GROUP BY 1),
inside AS (
  SELECT e.visit_id, c.campaign_id, c.campaign_name, count(*) AS n
  FROM ev e JOIN campaign_identifier c ON e.event_time BETWEEN c.start_date AND c.end_date GROUP BY 1, 2, 3),
split AS (SELECT DISTINCT visit_id FROM inside JOIN total USING (visit_id) WHERE n < events)
SELECT visit_id, campaign_id, campaign_name, events::BIGINT AS events, n::BIGINT AS events_inside,
  CAST(CAST((2 * 10000 * n + events) // (2 * events) AS DOUBLE) / 100 AS DECIMAL(5,2)) AS percentage_inside
FROM inside JOIN total USING (visit_id) WHERE visit_id IN (SELECT visit_id FROM split)
