WITH cells AS (
  SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_entries)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), sparse AS (
  SELECT column_name FROM cells
  GROUP BY column_name HAVING 10 * count(*) FILTER (value = '\N') > 3 * count(*)
), numbered AS (
  SELECT column_name, row_number() OVER () AS column_order FROM (DESCRIBE raw_entries)
), decided AS (
  SELECT *,
    CASE
      WHEN column_name NOT IN (
        'result_id', 'race_year', 'race_date', 'fp1_time', 'fp2_time', 'fp3_time', 'quali_time',
        'sprint_time', 'country', 'alt', 'grid', 'race_position_order', 'driver_number',
        'driver_nationality', 'constructor_nationality', 'q1', 'q2', 'q3'
      ) THEN 'unwanted'
      WHEN column_name IN (SELECT column_name FROM sparse) THEN 'sparse'
      ELSE 'kept'
    END AS decision
  FROM numbered
)
SELECT column_name, decision,
  CASE WHEN decision = 'kept'
    THEN row_number() OVER (PARTITION BY decision ORDER BY column_order)::INTEGER
  END AS kept_position
FROM decided
