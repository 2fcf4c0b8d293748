SELECT product_id, count(*) FILTER (NOT is_recent) AS n_earlier, count(*) FILTER (is_recent) AS n_recent,
  count(*) FILTER (negative = 1 AND NOT is_recent) / n_earlier AS earlier_rate,
  count(*) FILTER (negative = 1 AND is_recent) / n_recent AS recent_rate,
  recent_rate - earlier_rate AS rise
FROM (SELECT *, max(review_day) OVER () - review_day < 90 AS is_recent FROM dated_reviews)
GROUP BY product_id
HAVING n_earlier >= 5 AND n_recent >= 5 AND recent_rate > earlier_rate
