WITH counted AS (
  SELECT result_id, 0 AS column_order, 'country' AS column_name, country AS category
  FROM archived_entries WHERE country IS NOT NULL
  UNION ALL
  SELECT result_id, 1, 'driver_nationality', driver_nationality
  FROM archived_entries WHERE country || driver_nationality IS NOT NULL
  UNION ALL
  SELECT result_id, 2, 'constructor_nationality', constructor_nationality
  FROM archived_entries WHERE country || driver_nationality || constructor_nationality IS NOT NULL
), vocabulary AS (
  SELECT column_order, column_name, category, count(*) AS entries,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) AS place,
    count(*) OVER (PARTITION BY column_name) AS size
  FROM counted GROUP BY column_order, column_name, category
)
SELECT column_name, category, (place - 1)::INTEGER AS category_index, entries,
  place = size AS is_baseline
FROM vocabulary
