WITH complete AS (
  SELECT * FROM archived_entries
  WHERE race_year IS NOT NULL AND grid IS NOT NULL AND race_month IS NOT NULL
    AND isfinite(alt) AND isfinite(q1_millsec)
    AND country || driver_nationality || constructor_nationality IS NOT NULL
), categories AS (
  SELECT * FROM complete UNPIVOT (
    category FOR column_name IN (country, driver_nationality, constructor_nationality)
  )
), numbers AS (
  SELECT top_3, unnest(range(5)) AS column_order,
    unnest(['race_year', 'grid', 'alt', 'q1_millsec', 'race_month']) AS column_name,
    unnest([race_year, grid, alt, q1_millsec, race_month]::DOUBLE[]) AS value
  FROM complete
), cells AS (
  SELECT top_3, column_name || '=' || v.category AS slot_name,
    (v.category = c.category)::DOUBLE AS value
  FROM categories c
  JOIN (SELECT DISTINCT column_name, category FROM categories) v USING (column_name)
  UNION ALL
  SELECT top_3, column_name, value FROM numbers
  UNION ALL -- The numeric slots exist even without rows.
  SELECT NULL, unnest(['race_year', 'grid', 'alt', 'q1_millsec', 'race_month']), NULL
), correlated AS (
  SELECT slot_name,
    CASE WHEN min(value) < max(value) AND min(top_3 = 'yes') < max(top_3 = 'yes')
      THEN corr(value, (top_3 = 'yes')::DOUBLE)
    END AS r
  FROM cells GROUP BY slot_name
)
SELECT *, row_number() OVER (ORDER BY round(abs(r), 9) DESC NULLS LAST, slot_name)::INTEGER AS place
FROM correlated
