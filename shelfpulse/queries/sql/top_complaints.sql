SELECT filter_id, CAST(row_number() OVER (PARTITION BY filter_id ORDER BY n_products DESC, topic) AS INTEGER) AS place,
  topic, n_products
FROM topic_frequency
QUALIFY place <= 10
