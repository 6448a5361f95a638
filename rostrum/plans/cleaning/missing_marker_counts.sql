WITH cells AS (
  SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_entries)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT n.column_name, count(c.column_name) AS total_rows, count(*) FILTER (value = '\N') AS markers,
  total_rows - count(value) AS null_values, markers / nullif(total_rows, 0) AS marker_share
FROM (DESCRIBE raw_entries) n LEFT JOIN cells c ON c.column_name = n.column_name
GROUP BY n.column_name
