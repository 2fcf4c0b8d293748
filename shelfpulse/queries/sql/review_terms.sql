SELECT ingest_order, tokens,
  [tokens[i] || ' ' || tokens[i + 1] FOR i IN range(1, len(tokens))] AS bigrams,
  [token FOR token IN tokens IF NOT list_contains(ignored, token)] AS content_tokens
FROM (
  SELECT ingest_order, regexp_extract_all(review_text, '[a-z0-9]{2,}') AS tokens,
    (SELECT coalesce(list(word), []) FROM stop_words) AS ignored
  FROM clean_reviews
)
