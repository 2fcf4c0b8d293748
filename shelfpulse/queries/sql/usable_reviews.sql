-- The records that pass the null and length rules, labelled; repeats are still in.
SELECT t.ingest_order, t.product_id, t.rating, t.is_recommended, t.submission_time, n.review_text,
  coalesce(t.review_title, '') AS review_title, t.product_name, t.brand_name, t.price_usd,
  CASE WHEN t.rating < 3 OR t.is_recommended = 0 THEN 1 ELSE 0 END AS negative, n.review_length, r.shard
FROM typed_reviews t
JOIN normalize_review_text n USING (ingest_order)
JOIN raw_reviews r USING (ingest_order)
WHERE t.product_id IS NOT NULL AND t.rating IS NOT NULL AND length(n.review_text) > 10
