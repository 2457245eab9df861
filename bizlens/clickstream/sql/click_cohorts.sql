WITH ev AS (SELECT DISTINCT * FROM web_events),
users AS (SELECT DISTINCT cookie_id, user_id FROM web_users),
v AS (
  SELECT ev.visit_id, min(ev.cookie_id) AS cookie_id, min(ev.event_time) AS visit_start_time,
         count(*) FILTER (WHERE ev.event_type = 1) AS page_views,
         count(*) FILTER (WHERE ev.event_type = 2) AS cart_adds,
         max(CASE WHEN ev.event_type = 3 THEN 1 ELSE 0 END)::INTEGER AS purchase,
         count(*) FILTER (WHERE ev.event_type = 4) AS impression,
         count(*) FILTER (WHERE ev.event_type = 5) AS click,
         string_agg(p.page_name, ', ' ORDER BY ev.sequence_number) FILTER (WHERE ev.event_type = 2) AS cart_products
  FROM ev LEFT JOIN page_hierarchy p ON p.page_id = ev.page_id
  GROUP BY ev.visit_id
),
visits AS (
  SELECT u.user_id, v.visit_id, v.visit_start_time, v.page_views::BIGINT AS page_views,
         v.cart_adds::BIGINT AS cart_adds, v.purchase, c.campaign_name,
         v.impression::BIGINT AS impression, v.click::BIGINT AS click, v.cart_products
  FROM v
  LEFT JOIN users u ON u.cookie_id = v.cookie_id
  LEFT JOIN campaign_identifier c ON v.visit_start_time BETWEEN c.start_date AND c.end_date
),
spine(has_clicked) AS (VALUES ('True'), ('False')),
c AS (
  SELECT CASE WHEN click > 0 THEN 'True' ELSE 'False' END AS has_clicked,
         count(*) AS visitors, sum(purchase) AS purchases
  FROM visits GROUP BY 1
)
SELECT s.has_clicked, coalesce(c.visitors, 0)::BIGINT AS visitors, coalesce(c.purchases, 0)::BIGINT AS purchases,
       CASE WHEN coalesce(c.visitors, 0) > 0 THEN
         CAST(CAST((20000 * c.purchases + c.visitors) // (2 * c.visitors) AS DOUBLE) / 100 AS DECIMAL(5,2)) END AS purchase_rate
FROM spine s LEFT JOIN c USING (has_clicked)
