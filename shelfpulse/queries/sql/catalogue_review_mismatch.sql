SELECT p.product_id, count(*) AS review_volume, p.review_count - count(*) AS count_difference,
  p.rating - avg(r.rating) AS rating_difference,
  count(*) FILTER (r.product_name <> p.product_name) AS n_other_name,
  count(*) FILTER (r.brand_name <> p.brand_name) AS n_other_brand,
  count(*) FILTER (r.price_usd <> p.price_usd) AS n_other_price
FROM clean_products p
JOIN clean_reviews r ON r.product_id = p.product_id
GROUP BY p.product_id, p.review_count, p.rating
