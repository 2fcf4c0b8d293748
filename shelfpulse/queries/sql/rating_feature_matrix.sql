SELECT product_id, input_name AS feature, (coalesce(x, fill_number) - center) / spread AS feature_value
FROM rating_numeric_inputs
JOIN rating_input_statistics USING (input_name)
UNION ALL
SELECT product_id, input_name || '=' || x, 1
FROM rating_categorical_inputs
