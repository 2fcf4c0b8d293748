SELECT f.brand_name, count(*) AS n_products, count(*) FILTER (f.review_volume = 0) AS n_unreviewed,
  f.brand_total_reviews, coalesce(sum(n.n_negative), 0) / nullif(f.brand_total_reviews, 0) AS negative_rate,
  avg(f.rating) AS avg_rating, avg(q.quality_score) AS avg_quality_score,
  first(f.product_id ORDER BY q.place) AS best_product_id, last(f.product_id ORDER BY q.place) AS worst_product_id
FROM product_features f
JOIN quality_scores q ON q.product_id IS NOT DISTINCT FROM f.product_id
LEFT JOIN negative_review_counts n ON n.product_id = f.product_id
GROUP BY f.brand_name, f.brand_total_reviews
