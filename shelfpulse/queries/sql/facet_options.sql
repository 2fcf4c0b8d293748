SELECT *, CAST(row_number() OVER (PARTITION BY facet ORDER BY facet_value) AS INTEGER) AS place
FROM (
  SELECT 'brand_name' AS facet, brand_name AS facet_value FROM baseline_health_report
  UNION SELECT 'primary_category', primary_category FROM baseline_health_report
  UNION SELECT 'risk_flag', risk_flag FROM baseline_health_report
)
