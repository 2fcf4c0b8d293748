WITH listed AS (
  SELECT product_id, CAST(date_trunc('month', submission_time) AS DATE) AS month_start, negative
  FROM clean_reviews SEMI JOIN clean_products USING (product_id)
  WHERE submission_time IS NOT NULL
), months AS (
  SELECT DISTINCT month_start FROM listed WHERE month_start > (SELECT min(month_start) FROM listed)
), flags AS (
  SELECT m.month_start,
    round(coalesce(avg(r.negative) FILTER (r.month_start < m.month_start), 0), 9) AS rate,
    round(any_value(p.rating_gap), 9) AS gap,
    CASE WHEN rate >= 0.25 AND gap <= -0.25 THEN 'High' WHEN rate >= 0.15 OR gap <= -0.15 THEN 'Medium'
      ELSE 'Low' END AS flag,
    count(*) FILTER (r.month_start = m.month_start) AS reviews,
    count(*) FILTER (r.month_start = m.month_start AND r.negative = 1) AS negatives
  FROM baseline_health_report p CROSS JOIN months m
  LEFT JOIN listed r ON r.product_id = p.product_id
  GROUP BY m.month_start, p.product_id
)
SELECT month_start, flag AS risk_flag, count(reviews) AS n_products,
  CAST(coalesce(sum(reviews), 0) AS BIGINT) AS n_reviews, CAST(coalesce(sum(negatives), 0) AS BIGINT) AS n_negative,
  n_negative / nullif(n_reviews, 0) AS outcome_rate,
  outcome_rate / nullif(sum(n_negative) OVER whole / sum(n_reviews) OVER whole, 0) AS lift
FROM (SELECT month_start, unnest(['High', 'Medium', 'Low']) AS flag FROM months)
LEFT JOIN flags USING (month_start, flag)
GROUP BY month_start, flag
WINDOW whole AS (PARTITION BY month_start)
