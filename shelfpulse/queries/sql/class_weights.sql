SELECT negative, count(*) AS n_reviews, count(*) / sum(count(*)) OVER () AS class_share,
  sum(count(*)) OVER () / (2 * count(*)) AS class_weight
FROM clean_reviews
GROUP BY negative
