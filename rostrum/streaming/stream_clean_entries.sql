WITH parsed AS (
  SELECT *,
    try_cast(regexp_extract(alt, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS INTEGER)::DOUBLE AS metres,
    CASE WHEN regexp_full_match(q1, ' *[0-9]{1,4}:[0-9]{1,4}\.[0-9]{1,4} *')
      THEN list_dot_product(regexp_extract_all(q1, '[0-9]+')::DOUBLE[], [60000, 1000, 1])
    END AS millis
  FROM raw_entries
), medians AS (
  SELECT quantile_disc(alt, 0.5) FILTER (isfinite(alt)) AS median_metres,
    quantile_disc(q1_millsec, 0.5) FILTER (isfinite(q1_millsec)) AS median_millis
  FROM archived_entries
)
SELECT result_id, race_year, country, driver_nationality, constructor_nationality, grid,
  coalesce(metres, (SELECT median_metres FROM medians)) AS alt,
  coalesce(millis, (SELECT median_millis FROM medians)) AS q1_millsec,
  try_cast(regexp_extract(split_part(trim(race_date, ' '), '-', 2), '^[0-9]{1,9}$') AS INTEGER)
    AS race_month,
  CASE WHEN race_position_order BETWEEN 1 AND 3 THEN 'yes' ELSE 'no' END AS top_3, published_at
FROM parsed
QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY published_at DESC) = 1
