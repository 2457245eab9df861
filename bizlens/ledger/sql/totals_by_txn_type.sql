SELECT txn_type, count(*)::BIGINT AS unique_count, sum(txn_amount)::BIGINT AS total_amount FROM customer_transactions GROUP BY txn_type
