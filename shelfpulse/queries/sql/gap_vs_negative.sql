SELECT filter_id, product_id, product_name, rating_gap, negative_rate, risk_flag, review_count
FROM filter_saved_report
