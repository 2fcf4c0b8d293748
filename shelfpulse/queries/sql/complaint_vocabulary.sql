SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index, n_occurrences, n_reviews,
  ln((1 + (SELECT count(*) FROM clean_reviews WHERE negative = 1)) / (1 + n_reviews)) + 1 AS idf
FROM (
  SELECT term, CAST(sum(n) AS BIGINT) AS n_occurrences, count(*) AS n_reviews
  FROM complaint_term_counts
  GROUP BY term
  HAVING count(*) >= 5
  ORDER BY n_occurrences DESC, term
  LIMIT 10000
)
