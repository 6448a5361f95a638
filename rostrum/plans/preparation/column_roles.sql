WITH counts(layout_order, column_name, column_role, null_values, distinct_values) AS (
  SELECT 0, 'country', 'category', count(*) - count(value), count(DISTINCT value)
    FROM (SELECT country AS value FROM archived_entries)
  UNION ALL SELECT 1, 'driver_nationality', 'category', count(*) - count(value),
    count(DISTINCT value)
    FROM (SELECT driver_nationality AS value FROM archived_entries)
  UNION ALL SELECT 2, 'constructor_nationality', 'category', count(*) - count(value),
    count(DISTINCT value)
    FROM (SELECT constructor_nationality AS value FROM archived_entries)
  UNION ALL SELECT 3, 'race_year', 'numeric', count(*) - count(value), count(DISTINCT value)
    FROM (SELECT race_year AS value FROM archived_entries)
  UNION ALL SELECT 4, 'grid', 'numeric', count(*) - count(value), count(DISTINCT value)
    FROM (SELECT grid AS value FROM archived_entries)
  UNION ALL SELECT 5, 'alt', 'numeric', count(*) - count(value), count(DISTINCT value)
    FROM (SELECT alt AS value FROM archived_entries)
  UNION ALL SELECT 6, 'q1_millsec', 'numeric', count(*) - count(value), count(DISTINCT value)
    FROM (SELECT q1_millsec AS value FROM archived_entries)
  UNION ALL SELECT 7, 'race_month', 'numeric', count(*) - count(value), count(DISTINCT value)
    FROM (SELECT race_month AS value FROM archived_entries)
  UNION ALL SELECT 8, 'result_id', 'key', count(*) - count(value), count(DISTINCT value)
    FROM (SELECT result_id AS value FROM archived_entries)
  UNION ALL SELECT 9, 'top_3', 'label', count(*) - count(value), count(DISTINCT value)
    FROM (SELECT top_3 AS value FROM archived_entries)
), sized AS (
  SELECT *,
    CASE column_role WHEN 'numeric' THEN 1 WHEN 'category' THEN greatest(distinct_values - 1, 0)
      ELSE 0
    END AS slots
  FROM counts
)
SELECT * EXCLUDE (layout_order),
  CASE WHEN slots > 0 THEN sum(slots) OVER (ORDER BY layout_order) - slots END::BIGINT AS first_slot
FROM sized
