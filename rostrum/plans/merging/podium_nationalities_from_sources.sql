WITH results AS (
  SELECT * FROM race_results
  QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY published_at DESC) = 1
)
SELECT row_number() OVER (ORDER BY count(*) DESC, driver_nationality NULLS LAST)::INTEGER AS place,
  driver_nationality, count(*) AS podiums
FROM results JOIN drivers USING (driver_id)
WHERE race_position_order BETWEEN 1 AND 3
GROUP BY driver_nationality
