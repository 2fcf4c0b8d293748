SELECT filter_id, facet AS page_section, CAST(place AS BIGINT) AS place, facet_value AS label,
  CAST(NULL AS DOUBLE) AS figure
FROM facet_options CROSS JOIN report_filters
UNION ALL
SELECT filter_id, 'kpis', unnest([1, 2, 3, 4]),
  unnest(['n_products', 'avg_rating', 'avg_negative_rate', 'avg_quality_score']),
  unnest([n_products, avg_rating, avg_negative_rate, avg_quality_score])
FROM report_kpis
UNION ALL
SELECT filter_id, 'risks', row_number() OVER (PARTITION BY filter_id ORDER BY risk_flag), risk_flag, n_products
FROM risk_distribution
UNION ALL
SELECT filter_id, 'complaints', place, topic, n_products
FROM top_complaints
UNION ALL
SELECT filter_id, 'products',
  row_number() OVER (PARTITION BY filter_id ORDER BY round(quality_score, 9) DESC, product_id NULLS LAST),
  product_id, quality_score
FROM filter_saved_report
