SELECT input_name, fill_number, avg(filled) AS center,
  CASE WHEN min(filled) = max(filled) THEN 1 ELSE stddev_pop(filled) END AS spread,
  CAST(NULL AS VARCHAR) AS fill_text, CAST(NULL AS BIGINT) AS n_values
FROM (
  SELECT input_name, coalesce(median(x) OVER (PARTITION BY input_name), 0) AS fill_number,
    coalesce(x, fill_number) AS filled
  FROM rating_numeric_inputs
)
GROUP BY input_name, fill_number
UNION ALL
SELECT input_name, NULL, NULL, NULL, first(x ORDER BY n DESC, x), count(*)
FROM (SELECT input_name, x, count(*) AS n FROM rating_categorical_inputs GROUP BY input_name, x)
GROUP BY input_name
