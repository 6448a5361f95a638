WITH counted AS (
  SELECT * FROM raw_entries
  QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY published_at DESC) = 1
)
SELECT column_name, category, count(*) AS entries,
  count(*) FILTER (race_position_order BETWEEN 1 AND 3) AS podiums
FROM counted UNPIVOT INCLUDE NULLS (
  category FOR column_name IN (country, driver_nationality, constructor_nationality)
)
GROUP BY column_name, category
