-- How often each content word occurs in each negative clean review.
SELECT ingest_order, product_id, term, count(*) AS n
FROM (
  SELECT ingest_order, product_id, unnest(content_tokens) AS term
  FROM review_terms JOIN clean_reviews USING (ingest_order)
  WHERE negative = 1
)
GROUP BY ingest_order, product_id, term
