WITH scores AS (
  SELECT model_name, score AS threshold, count(*) FILTER (true_label = 1) AS hits,
    count(*) FILTER (true_label = 0) AS misses
  FROM prediction_log WHERE true_label IN (0, 1) AND isfinite(score)
  GROUP BY model_name, score
), points AS (
  SELECT model_name, row_number() OVER downwards AS point, threshold,
    sum(hits) OVER downwards::BIGINT AS true_positives,
    sum(misses) OVER downwards::BIGINT AS false_positives,
    sum(hits) OVER (PARTITION BY model_name)::BIGINT AS positives,
    sum(misses) OVER (PARTITION BY model_name)::BIGINT AS negatives
  FROM scores
  WINDOW downwards AS (PARTITION BY model_name ORDER BY threshold DESC)
)
SELECT model_name, positives + negatives AS predictions, threshold,
  true_positives + negatives - false_positives AS correct_rows,
  correct_rows / predictions AS accuracy,
  greatest(positives, negatives) / predictions AS majority_accuracy
FROM points
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY correct_rows DESC, threshold DESC) = 1
