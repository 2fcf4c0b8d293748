WITH months AS (
  SELECT product_id, CAST(date_trunc('month', review_day) AS DATE) AS month_start, count(*) AS n_reviews,
    avg(rating) AS avg_rating, avg(negative) AS negative_rate, sum(negative) AS n_negative
  FROM dated_reviews
  GROUP BY ALL
)
SELECT m.* EXCLUDE (n_negative), p.negative_rate AS previous_rate,
  sum(m.n_negative) OVER so_far / sum(m.n_reviews) OVER so_far AS running_rate
FROM months m
LEFT JOIN months p ON p.product_id = m.product_id AND p.month_start = m.month_start - INTERVAL 1 MONTH
WINDOW so_far AS (PARTITION BY m.product_id ORDER BY m.month_start)
