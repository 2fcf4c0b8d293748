SELECT primary_category,
  CAST(row_number() OVER (PARTITION BY primary_category ORDER BY n_negative DESC, product_id) AS INTEGER) AS place,
  product_id, brand_name, n_negative, negative_share, negative_rate, rating_gap, top_complaint_topic
FROM (
  SELECT *, n_negative / sum(n_negative) OVER (PARTITION BY primary_category) AS negative_share
  FROM baseline_health_report JOIN negative_review_counts USING (product_id)
)
WHERE risk_flag = 'High'
QUALIFY place <= 20
