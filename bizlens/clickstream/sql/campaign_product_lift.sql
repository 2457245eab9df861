WITH visits AS (
    SELECT visit_id, min(event_time) AS started, bool_or(event_type = 3) AS purchased FROM web_events GROUP BY visit_id
),
bought AS (
    SELECT DISTINCT visit_id, product_id
    FROM web_events JOIN page_hierarchy USING (page_id) JOIN visits USING (visit_id)
    WHERE event_type = 2 AND purchased AND product_id IS NOT NULL
),
promoted AS (
    SELECT DISTINCT campaign_id, campaign_name, start_date, end_date, product_id
    FROM campaign_identifier, page_hierarchy
    WHERE product_id BETWEEN CAST(split_part(products, '-', 1) AS INTEGER) AND CAST(split_part(products, '-', 2) AS INTEGER)
),
covered AS (
    SELECT DISTINCT product_id, visit_id FROM promoted JOIN visits ON started BETWEEN start_date AND end_date
),
counts AS (
    SELECT p.campaign_id, p.product_id, p.campaign_name,
           count(*) FILTER (v.started BETWEEN p.start_date AND p.end_date) AS visits,
           count(*) FILTER (v.started BETWEEN p.start_date AND p.end_date AND b.visit_id IS NOT NULL) AS buying_visits,
           count(*) FILTER (c.visit_id IS NULL) AS other_visits,
           count(*) FILTER (c.visit_id IS NULL AND b.visit_id IS NOT NULL) AS other_buying_visits
    FROM promoted p CROSS JOIN visits v
    LEFT JOIN bought b ON b.visit_id = v.visit_id AND b.product_id = p.product_id
    LEFT JOIN covered c ON c.visit_id = v.visit_id AND c.product_id = p.product_id
    GROUP BY ALL
)
SELECT *, (buying_visits / nullif(visits, 0)) / nullif(other_buying_visits / nullif(other_visits, 0), 0) AS lift FROM counts
