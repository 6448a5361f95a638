-- The Mann-Whitney statistic: the area follows from the sum of the positives' mid-ranks.
WITH ranked AS (
  SELECT model_name, true_label,
    rank() OVER (PARTITION BY model_name ORDER BY score)
      + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mid_rank
  FROM prediction_log WHERE true_label IN (0, 1) AND isfinite(score)
)
SELECT model_name, count(*) FILTER (true_label = 1) AS positives,
  count(*) FILTER (true_label = 0) AS negatives,
  (sum(mid_rank * true_label) - positives * (positives + 1) / 2)
    / nullif(positives * negatives, 0) AS roc_auc
FROM ranked GROUP BY model_name
