SELECT filter_id, top_complaint_topic AS topic, count(*) AS n_products
FROM filter_saved_report
GROUP BY filter_id, top_complaint_topic
