-- Pearson's r is the cosine between two slots' deviations from their means.
WITH complete AS (
  SELECT * FROM archived_entries
  WHERE race_year IS NOT NULL AND grid IS NOT NULL AND race_month IS NOT NULL
    AND isfinite(alt) AND isfinite(q1_millsec)
    AND country || driver_nationality || constructor_nationality IS NOT NULL
), counted AS (
  SELECT result_id, 0 AS column_order, 'country' AS column_name, country AS category
  FROM complete WHERE country IS NOT NULL
  UNION ALL
  SELECT result_id, 1, 'driver_nationality', driver_nationality
  FROM complete WHERE country || driver_nationality IS NOT NULL
  UNION ALL
  SELECT result_id, 2, 'constructor_nationality', constructor_nationality
  FROM complete WHERE country || driver_nationality || constructor_nationality IS NOT NULL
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
  FROM complete
), ranges AS (
  SELECT column_name, quantile_disc(value, 0.75) - quantile_disc(value, 0.25) AS width
  FROM numbers GROUP BY column_name
), cells AS (
  SELECT result_id, slot, column_name || '=' || i.category AS slot_name,
    (i.category = c.category)::DOUBLE AS value
  FROM counted c JOIN indicators i USING (column_name)
  UNION ALL
  SELECT result_id, column_order + (SELECT count(*) FROM indicators), column_name,
    CASE WHEN width = 0 THEN 0 ELSE value / width END
  FROM numbers JOIN ranges USING (column_name)
), centred AS (
  SELECT *, value - avg(value) OVER (PARTITION BY slot) AS deviation FROM cells
), slots AS (
  SELECT slot::INTEGER AS slot, slot_name, min(value) < max(value) AS varies,
    list(deviation ORDER BY result_id) AS deviations
  FROM centred GROUP BY slot, slot_name
  UNION ALL -- The numeric slots exist even without rows.
  SELECT unnest([0, 1, 2, 3, 4]), unnest(['race_year', 'grid', 'alt', 'q1_millsec', 'race_month']),
    false, NULL
  WHERE NOT EXISTS (SELECT * FROM complete)
)
SELECT a.slot AS index_a, b.slot AS index_b, a.slot_name AS slot_a, b.slot_name AS slot_b,
  CASE WHEN a.varies AND b.varies THEN list_cosine_similarity(a.deviations, b.deviations) END AS r
FROM slots a, slots b
