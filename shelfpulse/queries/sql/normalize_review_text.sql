SELECT ingest_order, words AS review_text, CAST(len(regexp_extract_all(words, '[^ ]+')) AS INTEGER) AS review_length
FROM (
  SELECT ingest_order,
    -- Unicode lowers the dotted capital I to an i and a combining dot; DuckDB alone would drop the dot.
    lower(replace(coalesce(review_text, ''), chr(304), 'i' || chr(775))) AS lowered,
    regexp_replace(lowered, '(https?://|www\.)[^\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g') AS without_links,
    regexp_replace(without_links, '<[^>\n]*>', ' ', 'g') AS without_tags,
    trim(regexp_replace(without_tags, '[^a-z0-9]+', ' ', 'g')) AS words
  FROM typed_reviews
)
