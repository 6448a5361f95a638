SELECT make_timestamp(epoch_us(published_at))::DATE AS published_day, column_name,
  count(*) AS total_rows, count(*) FILTER (value = '\N') AS markers,
  markers / total_rows AS marker_share, 10 * markers > 3 * total_rows AS too_sparse
FROM raw_entries UNPIVOT INCLUDE NULLS (
  value FOR column_name IN (
    alt, q1, q2, q3, driver_number, fp1_time, fp2_time, fp3_time, quali_time, sprint_time
  )
)
GROUP BY published_day, column_name
