SELECT p.*,
  coalesce(s.review_volume, 0) AS review_volume,
  coalesce(s.avg_review_rating, p.rating) AS avg_review_rating,
  coalesce(s.negative_rate, 0) AS negative_rate,
  coalesce(s.avg_review_length, 0) AS avg_review_length,
  coalesce(s.positive_rate, 1) AS positive_rate,
  ln(1 + p.price_usd) AS log_price,
  p.loves_count / nullif(p.review_count + 1, 0) AS popularity_score,
  CAST(sum(coalesce(s.review_volume, 0)) OVER (PARTITION BY p.brand_name) AS BIGINT) AS brand_total_reviews,
  avg(p.rating) OVER (PARTITION BY p.primary_category) AS category_avg_rating
FROM clean_products p
LEFT JOIN product_review_stats s ON s.product_id = p.product_id
