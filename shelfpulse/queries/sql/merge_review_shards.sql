WITH totals AS (SELECT shard, count(*) AS n_records FROM raw_reviews GROUP BY shard),
usable AS (SELECT shard, count(*) AS n FROM usable_reviews GROUP BY shard),
added AS (
  SELECT shard, count(*) AS n
  FROM (SELECT min(shard) AS shard FROM usable_reviews GROUP BY product_id, review_text)
  GROUP BY shard
)
SELECT shard, n_records, n_records - coalesce(usable.n, 0) AS n_unusable, coalesce(added.n, 0) AS n_added,
  coalesce(usable.n, 0) - coalesce(added.n, 0) AS n_repeats,
  CAST(sum(coalesce(added.n, 0)) OVER (ORDER BY shard) AS BIGINT) AS n_stored
FROM totals LEFT JOIN usable USING (shard) LEFT JOIN added USING (shard)
