WITH all_numbers AS (
  SELECT result_id, unnest(range(5)) AS column_order,
    unnest(['race_year', 'grid', 'alt', 'q1_millsec', 'race_month']) AS column_name,
    unnest([race_year, grid, alt, q1_millsec, race_month]::DOUBLE[]) AS value
  FROM archived_entries
), numbers AS (
  SELECT * FROM all_numbers WHERE isfinite(value)
), ranges AS (
  SELECT column_name, quantile_disc(value, 0.75) - quantile_disc(value, 0.25) AS width
  FROM numbers GROUP BY column_name
), cells AS (
  SELECT result_id, column_name, CASE WHEN width = 0 THEN 0 ELSE value / width END AS scaled
  FROM numbers JOIN ranges USING (column_name)
)
SELECT result_id, country, driver_nationality, constructor_nationality, top_3,
  max(scaled) FILTER (column_name = 'race_year') AS race_year_scaled,
  max(scaled) FILTER (column_name = 'grid') AS grid_scaled,
  max(scaled) FILTER (column_name = 'alt') AS alt_scaled,
  max(scaled) FILTER (column_name = 'q1_millsec') AS q1_millsec_scaled,
  max(scaled) FILTER (column_name = 'race_month') AS race_month_scaled
FROM archived_entries LEFT JOIN cells USING (result_id)
GROUP BY ALL
