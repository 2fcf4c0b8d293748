SELECT brand_name, n_products, first_value(brand_name) OVER spellings AS usual_name,
  first_value(n_products) OVER spellings AS n_usual_products
FROM (SELECT brand_name, count(*) AS n_products FROM clean_products GROUP BY brand_name)
WINDOW spellings AS (PARTITION BY lower(replace(brand_name, ' ', '')) ORDER BY n_products DESC, brand_name)
QUALIFY brand_name <> usual_name
