-- Every cell read as text, as a number and as a time; null where it is missing or no such thing.
SELECT table_name, record_id, column_name,
  CASE WHEN cell NOT IN
    ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
     '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
  THEN cell END AS as_text,
  CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(bare AS DOUBLE))
  THEN TRY_CAST(bare AS DOUBLE) END AS as_number,
  CASE WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') AND bare >= '0001'
  THEN TRY_CAST(bare AS TIMESTAMP) END AS as_time
FROM (SELECT *, trim(cell, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS bare FROM raw_cells)
