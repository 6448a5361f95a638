WITH arrivals AS (
  SELECT * FROM raw_entries
  QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY published_at DESC) = 1
), arriving AS (
  SELECT * FROM arrivals UNPIVOT (
    category FOR column_name IN (country, driver_nationality, constructor_nationality)
  )
), known AS (
  SELECT * FROM archived_entries UNPIVOT (
    category FOR column_name IN (country, driver_nationality, constructor_nationality)
  )
)
SELECT column_name, category, count(*) AS entries,
  count(*) / (SELECT count(*) FROM arrivals) AS share
FROM arriving ANTI JOIN known USING (column_name, category)
GROUP BY column_name, category
