SELECT filter_id, risk_flag, count(*) AS n_products
FROM filter_saved_report
GROUP BY filter_id, risk_flag
