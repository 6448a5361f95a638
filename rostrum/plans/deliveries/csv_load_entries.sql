WITH split AS (
  SELECT line_id, list_transform(
    regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,"]*),', 1),
    lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
  ) AS fields
  FROM entry_lines WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){12}')
), nullable AS (
  SELECT line_id, list_transform(fields, lambda f: nullif(nullif(f, ''), '\N')) AS f FROM split
)
SELECT line_id, f[1]::BIGINT AS result_id, f[2]::INTEGER AS race_year, f[3] AS race_date,
  f[4] AS race_name, f[5] AS country, f[6] AS driver_nationality, f[7] AS constructor_nationality,
  f[8]::INTEGER AS grid, f[9] AS alt, f[10] AS q1, f[11]::DOUBLE AS points,
  f[12]::INTEGER AS race_position_order
FROM nullable
WHERE regexp_full_match(f[1], '[0-9]{1,18}')
  AND regexp_full_match(coalesce(f[2], '0'), '-?[0-9]{1,9}')
  AND regexp_full_match(coalesce(f[8], '0'), '-?[0-9]{1,9}')
  AND regexp_full_match(coalesce(f[11], '0'), '-?[0-9]{1,9}(\.[0-9]+)?')
  AND regexp_full_match(coalesce(f[12], '0'), '-?[0-9]{1,9}')
