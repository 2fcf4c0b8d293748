SELECT record_id AS ingest_order,
  max(as_text) FILTER (column_name = 'product_id') AS product_id,
  max(as_number) FILTER (column_name = 'rating') AS rating,
  max(as_number) FILTER (column_name = 'is_recommended') AS is_recommended,
  max(as_time) FILTER (column_name = 'submission_time') AS submission_time,
  max(as_text) FILTER (column_name = 'review_text') AS review_text,
  max(as_text) FILTER (column_name = 'review_title') AS review_title,
  max(as_text) FILTER (column_name = 'product_name') AS product_name,
  max(as_text) FILTER (column_name = 'brand_name') AS brand_name,
  max(as_number) FILTER (column_name = 'price_usd') AS price_usd
FROM typed_cells
WHERE table_name = 'raw_reviews'
GROUP BY record_id
