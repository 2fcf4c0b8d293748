SELECT record_id AS ingest_order, * EXCLUDE (table_name, record_id)
FROM typed_catalogue_records
WHERE table_name = 'raw_products'
