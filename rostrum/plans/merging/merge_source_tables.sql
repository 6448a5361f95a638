WITH results AS (
  SELECT * FROM race_results
  QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY published_at DESC) = 1
), records AS (
  SELECT * FROM qualifying
  QUALIFY row_number() OVER (
    PARTITION BY race_id, driver_id, constructor_id ORDER BY published_at DESC, qualify_id DESC
  ) = 1
)
SELECT r.result_id, r.race_id, r.driver_id, r.constructor_id, a.circuit_id, r.status_id,
  q.qualify_id, a.* EXCLUDE (race_id, circuit_id), c.* EXCLUDE (circuit_id), r.grid,
  r.race_position_order, r.points, r.fastest_lap, r.fastest_lap_rank, r.fastest_lap_time,
  r.fastest_lap_speed, d.* EXCLUDE (driver_id), t.* EXCLUDE (constructor_id), q.quali_position,
  q.q1, q.q2, q.q3, s.status_text, r.published_at
FROM results r
JOIN races a ON a.race_id = r.race_id
JOIN circuits c ON c.circuit_id = a.circuit_id
JOIN drivers d ON d.driver_id = r.driver_id
JOIN constructors t ON t.constructor_id = r.constructor_id
JOIN finish_statuses s ON s.status_id = r.status_id
JOIN records q
  ON q.race_id = r.race_id AND q.driver_id = r.driver_id AND q.constructor_id = r.constructor_id
