SELECT r.ingest_order, r.product_id, r.price_usd,
  CASE WHEN t.lowest < r.ingest_order THEN 'repeated_id'
    WHEN t.price_usd IS NULL THEN 'no_price'
    WHEN t.price_usd NOT BETWEEN 1 AND 500 THEN 'price_out_of_range' END AS reason,
  nullif(t.lowest, r.ingest_order) AS first_order
FROM raw_products r
JOIN (SELECT *, min(ingest_order) OVER (PARTITION BY product_id) AS lowest FROM typed_products) t USING (ingest_order)
WHERE reason IS NOT NULL
