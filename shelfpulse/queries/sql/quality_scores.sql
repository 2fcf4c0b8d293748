WITH ingredients AS (
  SELECT product_id, coalesce(rating, 0) AS rating_norm,
    ln(CASE WHEN review_count > -1 THEN 1 + review_count ELSE 1 END) AS review_norm,
    positive_rate AS positive_norm, negative_rate AS negative_norm
  FROM product_features
), scaled AS (
  SELECT product_id,
    coalesce(
      (COLUMNS('.*_norm') - min(COLUMNS('.*_norm')) OVER ())
        / nullif(max(COLUMNS('.*_norm')) OVER () - min(COLUMNS('.*_norm')) OVER (), 0),
      0) AS "\0"
  FROM ingredients
)
SELECT *, 0.4 * rating_norm + 0.3 * review_norm + 0.2 * positive_norm - 0.1 * negative_norm AS quality_score,
  row_number() OVER (ORDER BY round(quality_score, 9) DESC, product_id NULLS LAST) AS place
FROM scaled
