WITH results AS (
  SELECT * FROM race_results
  QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY published_at DESC) = 1
), records AS (
  SELECT DISTINCT race_id, driver_id, constructor_id FROM qualifying
), judged AS (
  SELECT race_year, race_position_order BETWEEN 1 AND 3 AS is_podium,
    q.race_id IS NULL AS lacks_qualifying,
    list_count([c.circuit_id, d.driver_id, t.constructor_id, s.status_id, q.race_id]) = 5 AS is_kept
  FROM results r
  LEFT JOIN races a ON a.race_id = r.race_id
  LEFT JOIN circuits c ON c.circuit_id = a.circuit_id
  LEFT JOIN drivers d ON d.driver_id = r.driver_id
  LEFT JOIN constructors t ON t.constructor_id = r.constructor_id
  LEFT JOIN finish_statuses s ON s.status_id = r.status_id
  LEFT JOIN records q
    ON q.race_id = r.race_id AND q.driver_id = r.driver_id AND q.constructor_id = r.constructor_id
)
SELECT race_year, count(*) AS results, count(*) FILTER (is_kept) AS merged,
  count(*) FILTER (lacks_qualifying) AS without_qualifying, count(*) FILTER (is_podium) AS podiums,
  count(*) FILTER (is_podium AND is_kept) AS merged_podiums,
  (results - merged) / results AS lost_share
FROM judged GROUP BY race_year
