SELECT product_id, count(*) AS review_volume, avg(rating) AS avg_review_rating, avg(negative) AS negative_rate,
  avg(review_length) AS avg_review_length, 1 - avg(negative) AS positive_rate
FROM clean_reviews
GROUP BY product_id
