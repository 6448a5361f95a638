WITH numbers AS (
  SELECT result_id, unnest(range(5)) AS column_order,
    unnest(['race_year', 'grid', 'alt', 'q1_millsec', 'race_month']) AS column_name,
    unnest([race_year, grid, alt, q1_millsec, race_month]::DOUBLE[]) AS value
  FROM archived_entries
), categories AS (
  SELECT * FROM archived_entries UNPIVOT INCLUDE NULLS (
    category FOR column_name IN (country, driver_nationality, constructor_nationality)
  )
), problems AS (
  SELECT result_id, column_name, 'null_number' AS problem FROM numbers WHERE value IS NULL
  UNION ALL
  SELECT result_id, column_name, 'not_finite' FROM numbers WHERE NOT isfinite(value)
  UNION ALL
  SELECT result_id, column_name, 'null_category' FROM categories WHERE category IS NULL
  UNION ALL
  SELECT result_id, 'top_3', 'bad_label' FROM archived_entries WHERE top_3 NOT IN ('yes', 'no')
)
SELECT *, count(*) OVER (PARTITION BY result_id)::INTEGER AS row_problems FROM problems
