WITH l AS (SELECT region_id, end_date - start_date AS len FROM customer_nodes WHERE end_date <> DATE '9999-12-31')
SELECT region_id, quantile_cont(len, 0.5)::DOUBLE AS median, quantile_cont(len, 0.8)::DOUBLE AS eightieth_percentile,
  quantile_cont(len, 0.95)::DOUBLE AS ninety_fifth_percentile FROM l GROUP BY region_id
