-- The number of negative clean reviews of each product that has any.
SELECT product_id, count(*) AS n_negative
FROM clean_reviews
WHERE negative = 1
GROUP BY product_id
