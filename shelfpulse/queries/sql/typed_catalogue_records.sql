-- The typed records of the first export and of the updates.
SELECT table_name, record_id,
  max(as_text) FILTER (column_name = 'product_id') AS product_id,
  max(as_text) FILTER (column_name = 'product_name') AS product_name,
  max(as_text) FILTER (column_name = 'brand_name') AS brand_name,
  max(as_number) FILTER (column_name = 'loves_count') AS loves_count,
  max(as_number) FILTER (column_name = 'rating') AS rating,
  max(as_number) FILTER (column_name = 'reviews') AS review_count,
  max(as_number) FILTER (column_name = 'price_usd') AS price_usd,
  max(as_text) FILTER (column_name = 'primary_category') AS primary_category,
  max(as_text) FILTER (column_name = 'secondary_category') AS secondary_category,
  max(as_text) FILTER (column_name = 'tertiary_category') AS tertiary_category
FROM typed_cells
WHERE table_name <> 'raw_reviews'
GROUP BY table_name, record_id
