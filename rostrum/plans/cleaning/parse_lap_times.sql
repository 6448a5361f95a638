SELECT qualify_id, published_at,
  CASE WHEN regexp_full_match(q1, ' *[0-9]{1,4}:[0-9]{1,4}\.[0-9]{1,4} *')
    THEN list_dot_product(regexp_extract_all(q1, '[0-9]+')::DOUBLE[], [60000, 1000, 1])
  END::BIGINT AS q1_millsec,
  CASE WHEN regexp_full_match(q2, ' *[0-9]{1,4}:[0-9]{1,4}\.[0-9]{1,4} *')
    THEN list_dot_product(regexp_extract_all(q2, '[0-9]+')::DOUBLE[], [60000, 1000, 1])
  END::BIGINT AS q2_millsec,
  CASE WHEN regexp_full_match(q3, ' *[0-9]{1,4}:[0-9]{1,4}\.[0-9]{1,4} *')
    THEN list_dot_product(regexp_extract_all(q3, '[0-9]+')::DOUBLE[], [60000, 1000, 1])
  END::BIGINT AS q3_millsec
FROM qualifying
