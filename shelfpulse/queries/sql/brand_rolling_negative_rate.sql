SELECT brand_name, review_day, n_reviews, CAST(sum(n_reviews) OVER last_days AS BIGINT) AS n_reviews_30d,
  sum(n_negative) OVER last_days / sum(n_reviews) OVER last_days AS negative_rate_30d
FROM stream_brand_daily_feedback
WINDOW last_days AS (
  PARTITION BY brand_name ORDER BY review_day RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW
)
