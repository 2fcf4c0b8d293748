WITH titles AS (
  SELECT product_id, review_title
  FROM clean_reviews
  WHERE negative = 1 AND review_title <> ''
  GROUP BY product_id, review_title
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, review_title) = 1
)
SELECT f.*, f.category_avg_rating AS predicted_rating, f.rating - f.category_avg_rating AS rating_gap,
  coalesce(t.review_title, 'no_major_negative_topic') AS top_complaint_topic, q.quality_score,
  CASE WHEN round(f.negative_rate, 9) >= 0.25 AND round(rating_gap, 9) <= -0.25 THEN 'High'
    WHEN round(f.negative_rate, 9) >= 0.15 OR round(rating_gap, 9) <= -0.15 THEN 'Medium'
    ELSE 'Low' END AS risk_flag
FROM product_features f
JOIN quality_scores q ON q.product_id IS NOT DISTINCT FROM f.product_id
LEFT JOIN titles t ON t.product_id = f.product_id
