WITH per_user AS (
  SELECT user_id, count(DISTINCT cookie_id) AS n FROM web_users GROUP BY user_id
)
SELECT CAST(CAST((200 * sum(n) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS DECIMAL(10,2)) AS average_cookies
FROM per_user
