WITH parsed AS (
  SELECT *,
    try_cast(regexp_extract(alt, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS INTEGER)::DOUBLE AS metres,
    CASE WHEN regexp_full_match(q1, ' *[0-9]{1,4}:[0-9]{1,4}\.[0-9]{1,4} *')
      THEN list_dot_product(regexp_extract_all(q1, '[0-9]+')::DOUBLE[], [60000, 1000, 1])
    END AS millis
  FROM raw_entries
)
SELECT result_id, published_at,
  coalesce(metres, (SELECT quantile_disc(metres, 0.5) FROM parsed)) AS alt,
  coalesce(millis, (SELECT quantile_disc(millis, 0.5) FROM parsed)) AS q1_millsec,
  metres IS NULL AS alt_missing, millis IS NULL AS q1_missing
FROM parsed
