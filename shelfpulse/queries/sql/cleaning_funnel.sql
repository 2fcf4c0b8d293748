SELECT table_name, outcome, count(*) AS n_records,
  count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS record_share
FROM (
  SELECT 'raw_products' AS table_name, 'kept' AS outcome FROM clean_products
  UNION ALL SELECT 'raw_products', reason FROM rejected_products
  UNION ALL SELECT 'raw_reviews', 'kept' FROM clean_reviews
  UNION ALL SELECT 'raw_reviews', reason FROM rejected_reviews
)
GROUP BY table_name, outcome
