WITH results AS (
  SELECT * FROM race_results
  QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY published_at DESC) = 1
), records AS (
  SELECT * FROM qualifying
  QUALIFY row_number() OVER (
    PARTITION BY race_id, driver_id, constructor_id ORDER BY published_at DESC, qualify_id DESC
  ) = 1
)
SELECT result_id, race_year, race_date, country, alt, driver_nationality, constructor_nationality,
  status_text, q1, grid, race_position_order,
  concat_ws(
    ',',
    CASE WHEN a.race_id IS NULL THEN 'races' END,
    CASE WHEN c.circuit_id IS NULL THEN 'circuits' END,
    CASE WHEN d.driver_id IS NULL THEN 'drivers' END,
    CASE WHEN t.constructor_id IS NULL THEN 'constructors' END,
    CASE WHEN s.status_id IS NULL THEN 'finish_statuses' END,
    CASE WHEN q.qualify_id IS NULL THEN 'qualifying' END
  ) AS missing_sources
FROM results r
LEFT JOIN races a ON a.race_id = r.race_id
LEFT JOIN circuits c ON c.circuit_id = a.circuit_id
LEFT JOIN drivers d ON d.driver_id = r.driver_id
LEFT JOIN constructors t ON t.constructor_id = r.constructor_id
LEFT JOIN finish_statuses s ON s.status_id = r.status_id
LEFT JOIN records q
  ON q.race_id = r.race_id AND q.driver_id = r.driver_id AND q.constructor_id = r.constructor_id
