SELECT s.filter_id, r.*
FROM report_filters s
JOIN baseline_health_report r
  ON (coalesce(len(s.brands), 0) = 0 OR list_contains(s.brands, r.brand_name))
  AND (coalesce(len(s.categories), 0) = 0 OR list_contains(s.categories, r.primary_category))
  AND (coalesce(len(s.risks), 0) = 0 OR list_contains(s.risks, r.risk_flag))
