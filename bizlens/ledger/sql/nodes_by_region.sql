SELECT region_id, count(DISTINCT node_id)::BIGINT AS nodes FROM customer_nodes GROUP BY region_id
