SELECT min(ingest_order) AS kept_order, product_id, arg_min(rating, ingest_order) AS kept_rating,
  arg_min(negative, ingest_order) AS kept_negative, count(*) AS n_copies,
  count(*) FILTER (negative = 1) AS n_negative, min(rating) AS min_rating, max(rating) AS max_rating
FROM usable_reviews
GROUP BY product_id, review_text
HAVING count(DISTINCT rating) > 1 OR count(DISTINCT negative) > 1
