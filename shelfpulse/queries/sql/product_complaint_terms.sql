SELECT product_id,
  CAST(row_number() OVER (PARTITION BY product_id ORDER BY sum(n) * idf DESC, term) AS INTEGER) AS place,
  term, CAST(sum(n) AS BIGINT) AS n_occurrences, sum(n) * idf AS term_score
FROM complaint_term_counts
JOIN complaint_vocabulary USING (term)
GROUP BY product_id, term, idf
QUALIFY place <= 4
