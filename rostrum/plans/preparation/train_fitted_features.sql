WITH entries AS (
  SELECT *, ('0x' || md5('split:1:' || result_id)[:8])::BIGINT % 10000 < 7000 AS is_training
  FROM archived_entries
), numbers AS (
  SELECT result_id, is_training, unnest(range(5)) AS column_order,
    unnest(['race_year', 'grid', 'alt', 'q1_millsec', 'race_month']) AS column_name,
    unnest([race_year, grid, alt, q1_millsec, race_month]::DOUBLE[]) AS value
  FROM entries
), medians AS (
  SELECT column_name, quantile_disc(value, 0.5) AS middle
  FROM numbers WHERE is_training AND isfinite(value) GROUP BY column_name
), filled AS (
  SELECT result_id, is_training, column_name, if(isfinite(value), value, middle) AS value
  FROM numbers JOIN medians USING (column_name)
), ranges AS (
  SELECT column_name, quantile_disc(value, 0.75) - quantile_disc(value, 0.25) AS width
  FROM filled WHERE is_training GROUP BY column_name
), categories AS (
  SELECT * FROM entries UNPIVOT (
    category FOR column_name IN (country, driver_nationality, constructor_nationality)
  )
), vocabulary AS (
  SELECT column_name, category,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1 AS number
  FROM categories WHERE is_training GROUP BY column_name, category
), cells AS (
  SELECT result_id, column_name, number::INTEGER AS number, NULL::DOUBLE AS scaled
  FROM categories JOIN vocabulary USING (column_name, category)
  UNION ALL
  SELECT result_id, column_name, NULL, CASE WHEN width = 0 THEN 0 ELSE value / width END
  FROM filled JOIN ranges USING (column_name)
)
SELECT result_id, is_training,
  max(number) FILTER (column_name = 'country') AS country_index,
  max(number) FILTER (column_name = 'driver_nationality') AS driver_nationality_index,
  max(number) FILTER (column_name = 'constructor_nationality') AS constructor_nationality_index,
  max(scaled) FILTER (column_name = 'race_year') AS race_year_scaled,
  max(scaled) FILTER (column_name = 'grid') AS grid_scaled,
  max(scaled) FILTER (column_name = 'alt') AS alt_scaled,
  max(scaled) FILTER (column_name = 'q1_millsec') AS q1_millsec_scaled,
  max(scaled) FILTER (column_name = 'race_month') AS race_month_scaled
FROM entries LEFT JOIN cells USING (result_id)
GROUP BY result_id, is_training
