WITH winners AS (
  SELECT t.* EXCLUDE (table_name, record_id), u.update_id
  FROM typed_catalogue_records t
  JOIN product_updates u ON t.table_name = 'product_updates' AND u.update_id = t.record_id
  WHERE t.product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY t.product_id ORDER BY u.exported_at DESC, u.update_id DESC) = 1
), merged AS (
  SELECT w.*, CASE WHEN f.product_id IS NULL THEN 'inserted' ELSE 'updated' END AS change_kind
  FROM winners w LEFT JOIN first_product_records f ON f.product_id = w.product_id
  UNION ALL
  SELECT f.*, NULL, 'kept' FROM first_product_records f ANTI JOIN winners w ON f.product_id = w.product_id
)
SELECT * REPLACE (
  coalesce(brand_name, 'Unknown') AS brand_name,
  coalesce(loves_count, 0) AS loves_count,
  coalesce(rating, median(rating) OVER ()) AS rating,
  coalesce(review_count, 0) AS review_count,
  coalesce(primary_category, 'Unknown') AS primary_category,
  coalesce(secondary_category, 'Unknown') AS secondary_category,
  coalesce(tertiary_category, 'Unknown') AS tertiary_category
)
FROM merged
WHERE price_usd BETWEEN 1 AND 500
