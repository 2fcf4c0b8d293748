SELECT r.ingest_order, r.shard, r.product_id,
  CASE WHEN t.product_id IS NULL THEN 'no_product_id'
    WHEN t.rating IS NULL THEN 'no_rating'
    WHEN t.review_text IS NULL THEN 'no_text'
    WHEN u.lowest IS NULL THEN 'short_text'
    ELSE 'repeated_text' END AS reason,
  u.lowest AS kept_order
FROM raw_reviews r
JOIN typed_reviews t USING (ingest_order)
LEFT JOIN (
  SELECT ingest_order, min(ingest_order) OVER (PARTITION BY product_id, review_text) AS lowest FROM usable_reviews
) u USING (ingest_order)
WHERE u.lowest IS NULL OR u.lowest < r.ingest_order
