SELECT product_id,
  CASE WHEN product_id IN (SELECT product_id FROM typed_products) THEN 'dropped' ELSE 'unlisted' END AS cause,
  count(*) AS n_reviews, count(*) FILTER (negative = 1) AS n_negative,
  last(product_name ORDER BY ingest_order) AS product_name, last(brand_name ORDER BY ingest_order) AS brand_name
FROM clean_reviews
ANTI JOIN clean_products USING (product_id)
GROUP BY product_id
