WITH links(link, target) AS (
  VALUES
    ('race_results.race_id', 'races'),
    ('race_results.driver_id', 'drivers'),
    ('race_results.constructor_id', 'constructors'),
    ('race_results.status_id', 'finish_statuses'),
    ('qualifying.race_id', 'races'),
    ('qualifying.driver_id', 'drivers'),
    ('qualifying.constructor_id', 'constructors'),
    ('races.circuit_id', 'circuits'),
    ('race_results.qualifying', 'qualifying')
), pointers(link, key) AS (
  SELECT 'race_results.race_id', race_id::VARCHAR FROM race_results
  UNION ALL SELECT 'race_results.driver_id', driver_id::VARCHAR FROM race_results
  UNION ALL SELECT 'race_results.constructor_id', constructor_id::VARCHAR FROM race_results
  UNION ALL SELECT 'race_results.status_id', status_id::VARCHAR FROM race_results
  UNION ALL SELECT 'qualifying.race_id', race_id::VARCHAR FROM qualifying
  UNION ALL SELECT 'qualifying.driver_id', driver_id::VARCHAR FROM qualifying
  UNION ALL SELECT 'qualifying.constructor_id', constructor_id::VARCHAR FROM qualifying
  UNION ALL SELECT 'races.circuit_id', circuit_id::VARCHAR FROM races
  UNION ALL SELECT 'race_results.qualifying', race_id || '/' || driver_id || '/' || constructor_id
    FROM race_results
), targets(target, key) AS (
  SELECT 'races', race_id::VARCHAR FROM races
  UNION ALL SELECT 'drivers', driver_id::VARCHAR FROM drivers
  UNION ALL SELECT 'constructors', constructor_id::VARCHAR FROM constructors
  UNION ALL SELECT 'finish_statuses', status_id::VARCHAR FROM finish_statuses
  UNION ALL SELECT 'circuits', circuit_id::VARCHAR FROM circuits
  UNION ALL SELECT 'qualifying', race_id || '/' || driver_id || '/' || constructor_id
    FROM qualifying
), target_counts AS (
  SELECT target, key, count(*) AS matches FROM targets GROUP BY target, key
)
SELECT l.link, count(p.link) AS source_rows, count(p.link) - count(p.key) AS null_rows,
  count(p.key) FILTER (matches IS NULL) AS unmatched_rows,
  count(DISTINCT p.key) FILTER (matches IS NULL) AS unmatched_keys,
  count(*) FILTER (matches > 1) AS multiplied_rows
FROM links l
LEFT JOIN pointers p ON p.link = l.link
LEFT JOIN target_counts t ON t.target = l.target AND t.key = p.key
GROUP BY l.link
