WITH parsed AS (
  SELECT *,
    try_cast(regexp_extract(alt, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS INTEGER)::DOUBLE AS metres,
    CASE WHEN regexp_full_match(q1, ' *[0-9]{1,4}:[0-9]{1,4}\.[0-9]{1,4} *')
      THEN list_dot_product(regexp_extract_all(q1, '[0-9]+')::DOUBLE[], [60000, 1000, 1])
    END AS millis
  FROM raw_entries
), first_load AS (
  SELECT * FROM parsed WHERE published_at < TIMESTAMPTZ '2020-07-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY published_at DESC) = 1
)
SELECT result_id, race_year, country, driver_nationality, constructor_nationality, grid,
  coalesce(metres, (SELECT quantile_disc(metres, 0.5) FROM first_load)) AS alt,
  coalesce(millis, (SELECT quantile_disc(millis, 0.5) FROM first_load)) AS q1_millsec,
  CASE WHEN race_position_order BETWEEN 1 AND 3 THEN 'yes' ELSE 'no' END AS top_3, published_at
FROM parsed
QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY published_at DESC) = 1
