WITH cells AS (
  SELECT 'raw_reviews' AS table_name, ingest_order, submission_time AS cell FROM raw_reviews
  UNION ALL
  SELECT 'next_reviews', ingest_order, submission_time FROM next_reviews
), readings AS (
  SELECT *, regexp_replace(cell, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS bare,
    regexp_full_match(bare, '\d\d/\d\d/\d{4}( \d\d:\d\d:\d\d)?') AND bare[7:10] <> '0000' AS is_slashed,
    CASE WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?') AND bare[1:4] <> '0000'
      THEN try_strptime(replace(bare, 'T', ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) END AS iso,
    CASE WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d\.\d{1,6}') AND bare[1:4] <> '0000'
      THEN try_strptime(rpad(replace(bare, 'T', ' '), 26, '0'), '%Y-%m-%d %H:%M:%S.%f') END AS iso_fraction,
    CASE WHEN is_slashed THEN try_strptime(bare, ['%m/%d/%Y', '%m/%d/%Y %H:%M:%S']) END AS month_first,
    CASE WHEN is_slashed THEN try_strptime(bare, ['%d/%m/%Y', '%d/%m/%Y %H:%M:%S']) END AS day_first
  FROM cells
)
SELECT table_name, ingest_order, coalesce(iso, iso_fraction, month_first, day_first) AS submission_time,
  CASE WHEN iso IS NOT NULL THEN 'iso'
    WHEN iso_fraction IS NOT NULL THEN 'iso_fraction'
    WHEN month_first IS NOT NULL THEN 'month_first'
    WHEN day_first IS NOT NULL THEN 'day_first'
    WHEN cell NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
      '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 'unreadable'
    ELSE 'missing' END AS time_format
FROM readings
