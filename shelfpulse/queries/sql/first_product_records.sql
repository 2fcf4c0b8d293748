-- The earliest record of each product id.
SELECT * EXCLUDE (ingest_order)
FROM typed_products
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingest_order) = 1
