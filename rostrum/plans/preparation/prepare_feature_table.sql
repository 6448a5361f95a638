WITH measurable AS (
  SELECT * FROM archived_entries
  WHERE race_year IS NOT NULL AND grid IS NOT NULL AND race_month IS NOT NULL
    AND isfinite(alt) AND isfinite(q1_millsec)
), counted AS (
  SELECT result_id, 0 AS column_order, 'country' AS column_name, country AS category
  FROM measurable WHERE country IS NOT NULL
  UNION ALL
  SELECT result_id, 1, 'driver_nationality', driver_nationality
  FROM measurable WHERE country || driver_nationality IS NOT NULL
  UNION ALL
  SELECT result_id, 2, 'constructor_nationality', constructor_nationality
  FROM measurable WHERE country || driver_nationality || constructor_nationality IS NOT NULL
), vocabulary AS (
  SELECT column_order, column_name, category, count(*) AS entries,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) AS place,
    count(*) OVER (PARTITION BY column_name) AS size
  FROM counted GROUP BY column_order, column_name, category
), indicators AS (
  SELECT column_name, category, row_number() OVER (ORDER BY column_order, place) - 1 AS slot
  FROM vocabulary WHERE place < size
), numbers AS (
  SELECT result_id, unnest(range(5)) AS column_order,
    unnest(['race_year', 'grid', 'alt', 'q1_millsec', 'race_month']) AS column_name,
    unnest([race_year, grid, alt, q1_millsec, race_month]::DOUBLE[]) AS value
  FROM measurable
), ranges AS (
  SELECT column_name, quantile_disc(value, 0.75) - quantile_disc(value, 0.25) AS width
  FROM numbers GROUP BY column_name
), cells AS (
  SELECT result_id, slot, column_name || '=' || category AS slot_name, 1::DOUBLE AS slot_value
  FROM counted JOIN indicators USING (column_name, category)
  UNION ALL
  SELECT result_id, column_order + (SELECT count(*) FROM indicators), column_name, value / width
  FROM numbers JOIN ranges USING (column_name) WHERE width <> 0
)
SELECT result_id, slot::INTEGER AS slot, slot_name, slot_value, top_3
FROM cells JOIN measurable USING (result_id)
WHERE slot_value <> 0 AND country || driver_nationality || constructor_nationality IS NOT NULL
