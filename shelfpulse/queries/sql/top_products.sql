SELECT filter_id, CAST(row_number() OVER healthiest AS INTEGER) AS place,
  product_id, product_name, brand_name, primary_category, price_usd, rating, negative_rate, rating_gap,
  top_complaint_topic, quality_score, risk_flag
FROM filter_saved_report
WINDOW healthiest AS (PARTITION BY filter_id ORDER BY round(quality_score, 9) DESC, product_id NULLS LAST)
QUALIFY place <= 20
