WITH u AS (SELECT cookie_id, min(start_date) AS s FROM web_users GROUP BY cookie_id)
SELECT CAST(date_trunc('month', s) AS DATE) AS month, count(*)::BIGINT AS cookies FROM u GROUP BY 1
