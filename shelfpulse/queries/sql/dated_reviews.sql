-- The clean reviews with a submission time, and its day.
SELECT *, CAST(submission_time AS DATE) AS review_day
FROM clean_reviews
WHERE submission_time IS NOT NULL
