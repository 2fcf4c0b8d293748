SELECT * EXCLUDE (shard)
FROM usable_reviews
QUALIFY row_number() OVER (PARTITION BY product_id, review_text ORDER BY ingest_order) = 1
