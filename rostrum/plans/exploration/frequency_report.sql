WITH categories AS (
  SELECT * FROM archived_entries UNPIVOT INCLUDE NULLS (
    category FOR column_name IN (country, driver_nationality, constructor_nationality)
  )
), reported AS (
  SELECT column_name AS report, category FROM categories
  UNION ALL
  SELECT 'podium_' || column_name, category FROM categories
  WHERE top_3 = 'yes' AND column_name <> 'country'
)
SELECT report,
  row_number() OVER (PARTITION BY report ORDER BY count(*) DESC, category NULLS LAST)::INTEGER
    AS place,
  category, count(*) AS entries
FROM reported GROUP BY report, category
