-- The four categorical inputs of the rating model, one per row.
SELECT product_id, input_name, x
FROM product_features
UNPIVOT (x FOR input_name IN (brand_name, primary_category, secondary_category, tertiary_category))
