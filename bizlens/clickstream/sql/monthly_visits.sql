WITH ev AS (SELECT DISTINCT * FROM web_events),
starts AS (SELECT visit_id, min(event_time) AS s FROM ev GROUP BY visit_id)
SELECT CAST(date_trunc('month', s) AS DATE) AS month, count(*)::BIGINT AS visits
FROM starts GROUP BY 1
