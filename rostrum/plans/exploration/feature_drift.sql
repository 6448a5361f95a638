WITH entries AS (
  SELECT false AS is_new, country, driver_nationality, constructor_nationality,
    race_year::DOUBLE AS race_year, grid::DOUBLE AS grid, alt, q1_millsec,
    race_month::DOUBLE AS race_month
  FROM archived_entries
  UNION ALL
  SELECT true, country, driver_nationality, constructor_nationality, race_year, grid,
    try_cast(regexp_extract(alt, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS INTEGER),
    CASE WHEN regexp_full_match(q1, ' *[0-9]{1,4}:[0-9]{1,4}\.[0-9]{1,4} *')
      THEN list_dot_product(regexp_extract_all(q1, '[0-9]+')::DOUBLE[], [60000, 1000, 1])
    END,
    try_cast(regexp_extract(race_date, '^[^-]*-([0-9]{1,9})(-| *$)', 1) AS INTEGER)
  FROM raw_entries
  QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY published_at DESC) = 1
), features AS (
  SELECT ['race_year', 'grid', 'alt', 'q1_millsec', 'race_month'] AS numerics,
    ['country', 'driver_nationality', 'constructor_nationality'] AS categories
), numbers AS (
  SELECT is_new, unnest(numerics) AS column_name,
    unnest([race_year, grid, alt, q1_millsec, race_month]) AS value
  FROM entries, features
), sorted AS (
  SELECT column_name, list(value ORDER BY value) AS ascending
  FROM numbers WHERE isfinite(value) AND NOT is_new GROUP BY ALL
), deciles AS (
  SELECT column_name, [ascending[(k * len(ascending) + 9) // 10] FOR k IN range(1, 10)] AS cuts
  FROM sorted
), cells AS (
  SELECT is_new, column_name,
    CASE WHEN isfinite(value)
      THEN coalesce(len([cut FOR cut IN cuts IF cut < value]), 0)
    END::VARCHAR AS bin
  FROM numbers LEFT JOIN deciles USING (column_name)
  UNION ALL
  SELECT is_new, unnest(categories), unnest([country, driver_nationality, constructor_nationality])
  FROM entries, features
), counts AS (
  SELECT column_name, bin,
    count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows
  FROM cells GROUP BY ALL
), shares AS (
  SELECT *, (old_rows + 0.5::DOUBLE) / sum(old_rows + 0.5::DOUBLE) OVER feature AS a,
    (new_rows + 0.5::DOUBLE) / sum(new_rows + 0.5::DOUBLE) OVER feature AS b
  FROM counts WINDOW feature AS (PARTITION BY column_name)
)
SELECT column_name,
  coalesce(max(old_rows) FILTER (bin IS NULL), 0) AS archive_missing,
  coalesce(max(new_rows) FILTER (bin IS NULL), 0) AS new_missing,
  count(a) AS bins, coalesce(sum((a - b) * ln(a / b)), 0) AS stability_index
FROM (SELECT unnest(numerics || categories) AS column_name FROM features)
LEFT JOIN shares USING (column_name)
GROUP BY ALL
