SELECT table_name, column_name, count(*) AS n_records, count(*) - count(as_text) AS n_missing,
  CASE WHEN is_numeric THEN count(as_text) - count(as_number)
    WHEN column_name = 'submission_time' THEN count(as_text) - count(as_time)
    ELSE 0 END AS n_unreadable,
  min(as_number) FILTER (is_numeric) AS min_number,
  max(as_number) FILTER (is_numeric) AS max_number
FROM (
  SELECT *, column_name IN ('loves_count', 'rating', 'reviews', 'price_usd', 'is_recommended') AS is_numeric
  FROM typed_cells
  WHERE table_name <> 'product_updates'
)
GROUP BY table_name, column_name, is_numeric
