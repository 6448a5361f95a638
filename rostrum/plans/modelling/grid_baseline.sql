WITH scored AS (
  SELECT top_3 = 'yes' AS is_podium,
    unnest(['front_of_grid', 'never_podium']) AS rule,
    unnest([if(grid > 0, -grid::DOUBLE, '-inf'::DOUBLE), 0]) AS score,
    unnest([grid BETWEEN 1 AND 3, false]) AS says_podium
  FROM archived_entries
  WHERE race_year IS NOT NULL AND grid IS NOT NULL AND race_month IS NOT NULL
    AND isfinite(alt) AND isfinite(q1_millsec)
    AND country || driver_nationality || constructor_nationality IS NOT NULL
    AND ('0x' || md5('split:1:' || result_id)[:8])::BIGINT % 10000 >= 7000
), judged AS (
  SELECT rule, is_podium, (is_podium = says_podium)::INTEGER AS is_right,
    count(*) OVER (PARTITION BY rule, is_podium) AS true_rows,
    count(*) OVER (PARTITION BY rule, says_podium) AS predicted_rows,
    rank() OVER (PARTITION BY rule ORDER BY score)
      + (count(*) OVER (PARTITION BY rule, score) - 1) / 2 AS mid_rank
  FROM scored
)
SELECT rule, count(*) AS test_rows, avg(is_right) AS accuracy,
  avg(is_right * true_rows / predicted_rows) AS weighted_precision,
  avg(is_right) AS weighted_recall,
  avg(2 * is_right * true_rows / (true_rows + predicted_rows)) AS weighted_f1,
  (avg(mid_rank) FILTER (is_podium) - (count(*) FILTER (is_podium) + 1) / 2)
    / nullif(count(*) FILTER (NOT is_podium), 0) AS roc_auc
FROM judged GROUP BY rule
