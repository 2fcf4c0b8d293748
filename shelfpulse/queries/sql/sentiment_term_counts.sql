-- How often each word and word pair occurs in each clean review.
SELECT ingest_order, term, count(*) AS n
FROM (SELECT ingest_order, unnest(list_concat(tokens, bigrams)) AS term FROM review_terms)
GROUP BY ingest_order, term
