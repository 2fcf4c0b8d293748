SELECT filter_id, count(risk_flag) AS n_products, avg(rating) AS avg_rating,
  avg(negative_rate) AS avg_negative_rate, avg(quality_score) AS avg_quality_score
FROM report_filters
LEFT JOIN filter_saved_report USING (filter_id)
GROUP BY filter_id
