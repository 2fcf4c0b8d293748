-- Once the stream has ended, its table equals the batch result.
SELECT * FROM clean_reviews
