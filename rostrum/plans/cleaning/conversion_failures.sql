WITH failures AS (
  SELECT 'alt' AS column_name, alt AS raw_value, result_id FROM raw_entries
  WHERE try_cast(regexp_extract(alt, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS INTEGER) IS NULL
  UNION ALL
  SELECT 'q1', q1, result_id FROM raw_entries
  WHERE NOT regexp_full_match(q1, ' *[0-9]{1,4}:[0-9]{1,4}\.[0-9]{1,4} *')
  UNION ALL
  SELECT 'race_date', race_date, result_id FROM raw_entries
  WHERE NOT regexp_full_match(split_part(trim(race_date, ' '), '-', 2), '[0-9]{1,9}')
)
SELECT column_name, raw_value, count(*) AS entries, min(result_id) AS first_result_id
FROM failures WHERE raw_value <> '\N'
GROUP BY column_name, raw_value
