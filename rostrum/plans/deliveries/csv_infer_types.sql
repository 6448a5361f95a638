WITH header AS (
  SELECT 'result_id,race_year,race_date,race_name,country,driver_nationality,'
    || 'constructor_nationality,grid,alt,q1,points,race_position_order' AS text
), fields AS (
  SELECT file_name, unnest(string_split((SELECT text FROM header), ',')) AS column_name,
    unnest(list_transform(
      regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,"]*),', 1),
      lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
    )) AS field
  FROM entry_lines
  WHERE line_text <> (SELECT text FROM header)
    AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){12}')
), judged AS (
  SELECT file_name, column_name, nullif(field, '') AS value,
    regexp_full_match(value, '-?[0-9]+') AS is_whole,
    regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS is_day
  FROM fields
)
SELECT file_name, column_name,
  CASE count(value)
    WHEN 0 THEN 'string'
    WHEN count(try_cast(value AS INTEGER)) FILTER (is_whole) THEN 'int'
    WHEN count(try_cast(value AS BIGINT)) FILTER (is_whole) THEN 'bigint'
    WHEN count(*) FILTER (regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
    WHEN count(try_cast(value AS DATE)) FILTER (is_day) THEN 'date'
    ELSE 'string'
  END AS inferred_type,
  count(value) AS filled, count(*) FILTER (value = '\N') AS markers
FROM judged GROUP BY file_name, column_name
