-- The ten numeric inputs of the rating model, one per row.
SELECT product_id, input_name, CAST(x AS DOUBLE) AS x
FROM product_features UNPIVOT INCLUDE NULLS (x FOR input_name IN (
  price_usd, log_price, review_count, review_volume, negative_rate, positive_rate, popularity_score,
  brand_total_reviews, category_avg_rating, avg_review_length
))
