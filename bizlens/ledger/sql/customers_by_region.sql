SELECT region_id, count(DISTINCT customer_id)::BIGINT AS customers FROM customer_nodes GROUP BY region_id
