SELECT p.brand_name, r.review_day, count(*) AS n_reviews, count(*) FILTER (r.negative = 1) AS n_negative,
  avg(r.rating) AS avg_rating
FROM dated_reviews r
JOIN clean_products p ON p.product_id = r.product_id
GROUP BY p.brand_name, r.review_day
