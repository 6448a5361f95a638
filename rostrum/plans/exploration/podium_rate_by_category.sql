WITH categories AS (
  SELECT * FROM archived_entries UNPIVOT (
    category FOR column_name IN (country, driver_nationality, constructor_nationality)
  )
)
SELECT column_name, category, count(*) AS entries, count(*) FILTER (top_3 = 'yes') AS podiums,
  podiums / entries AS podium_rate,
  podium_rate / (SELECT nullif(avg((top_3 = 'yes')::INTEGER), 0) FROM archived_entries) AS lift
FROM categories GROUP BY column_name, category
