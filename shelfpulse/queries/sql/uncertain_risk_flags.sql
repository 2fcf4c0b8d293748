SELECT product_id, review_volume, negative_rate, rating_gap, risk_flag,
  (negative_rate + 1.96 ^ 2 / (2 * review_volume)
    - 1.96 * sqrt(negative_rate * (1 - negative_rate) / review_volume + (1.96 / (2 * review_volume)) ^ 2)
  ) / (1 + 1.96 ^ 2 / review_volume) AS lowest_rate,
  CASE WHEN round(lowest_rate, 9) >= 0.25 AND round(rating_gap, 9) <= -0.25 THEN 'High'
    WHEN round(lowest_rate, 9) >= 0.15 OR round(rating_gap, 9) <= -0.15 THEN 'Medium'
    ELSE 'Low' END AS supported_flag
FROM baseline_health_report
WHERE review_volume > 0 AND supported_flag <> risk_flag
