-- Every text cell of the three record tables, one per row.
SELECT 'raw_products' AS table_name, ingest_order AS record_id, column_name, cell
FROM raw_products UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (ingest_order))))
UNION ALL
SELECT 'raw_reviews', ingest_order, column_name, cell
FROM raw_reviews UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (ingest_order, shard))))
UNION ALL
SELECT DISTINCT 'product_updates', update_id, column_name, cell
FROM product_updates UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (update_id, exported_at))))
