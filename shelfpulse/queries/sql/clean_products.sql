SELECT * REPLACE (
  coalesce(brand_name, 'Unknown') AS brand_name,
  coalesce(loves_count, 0) AS loves_count,
  coalesce(rating, median(rating) OVER ()) AS rating,
  coalesce(review_count, 0) AS review_count,
  coalesce(primary_category, 'Unknown') AS primary_category,
  coalesce(secondary_category, 'Unknown') AS secondary_category,
  coalesce(tertiary_category, 'Unknown') AS tertiary_category
)
FROM first_product_records
WHERE price_usd BETWEEN 1 AND 500
