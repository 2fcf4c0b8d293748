SELECT product_id, window_start, count(*) AS n_reviews, count(*) FILTER (negative = 1) AS n_negative,
  n_negative / n_reviews AS negative_rate
FROM (
  SELECT product_id, negative, CAST(date_trunc('week', review_day) AS DATE) - unnest([0, 7, 14, 21]) AS window_start
  FROM dated_reviews
)
GROUP BY product_id, window_start
HAVING n_reviews >= 5 AND negative_rate >= 0.25
