WITH earlier_rates AS (
  SELECT product_id, avg(negative) AS rate
  FROM (
    SELECT product_id, arg_min(negative, ingest_order) AS negative
    FROM usable_reviews
    WHERE shard < (SELECT max(shard) FROM raw_reviews)
    GROUP BY product_id, review_text
  )
  GROUP BY product_id
), signals AS (
  SELECT 'earlier' AS run, product_id, coalesce(rate, 0) AS negative_rate,
    rating - avg(rating) OVER (PARTITION BY primary_category) AS gap
  FROM clean_products LEFT JOIN earlier_rates USING (product_id)
  UNION ALL
  SELECT 'later', product_id, negative_rate, rating - category_avg_rating FROM refresh_product_features
), flags AS (
  SELECT *,
    CASE WHEN round(negative_rate, 9) >= 0.25 AND round(gap, 9) <= -0.25 THEN 'High'
      WHEN round(negative_rate, 9) >= 0.15 OR round(gap, 9) <= -0.15 THEN 'Medium'
      ELSE 'Low' END AS risk_flag
  FROM signals
)
SELECT coalesce(e.product_id, l.product_id) AS product_id,
  CASE WHEN e.risk_flag IS NULL THEN 'entered'
    WHEN l.risk_flag IS NULL THEN 'left'
    WHEN l.risk_flag = 'High' OR e.risk_flag = 'Low' THEN 'worse'
    ELSE 'better' END AS change_kind,
  e.risk_flag AS old_flag, l.risk_flag AS new_flag,
  e.negative_rate AS old_negative_rate, l.negative_rate AS new_negative_rate
FROM (SELECT * FROM flags WHERE run = 'earlier') e
FULL JOIN (SELECT * FROM flags WHERE run = 'later') l ON e.product_id IS NOT DISTINCT FROM l.product_id
WHERE e.risk_flag IS DISTINCT FROM l.risk_flag
