SELECT ingest_order, term, n * idf / sqrt(sum((n * idf) ^ 2) OVER (PARTITION BY ingest_order)) AS weight
FROM complaint_term_counts
JOIN complaint_vocabulary USING (term)
