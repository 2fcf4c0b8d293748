SELECT CAST(3 - bit_count(grouping(primary_category, secondary_category, tertiary_category)) AS INTEGER) AS depth,
  primary_category, secondary_category, tertiary_category, count(*) AS n_products, avg(rating) AS avg_rating,
  median(price_usd) AS median_price, CAST(sum(review_volume) AS BIGINT) AS n_reviews,
  coalesce(sum(n_negative), 0) / nullif(sum(review_volume), 0) AS negative_rate
FROM product_features
LEFT JOIN negative_review_counts USING (product_id)
GROUP BY ROLLUP (primary_category, secondary_category, tertiary_category)
HAVING count(*) > 0
