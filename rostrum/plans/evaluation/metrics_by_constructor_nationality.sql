-- The Mann-Whitney statistic: the area follows from the sum of the positives' mid-ranks.
WITH ranked AS (
  SELECT model_name, constructor_nationality, true_label, predicted_label,
    rank() OVER (PARTITION BY model_name, constructor_nationality ORDER BY score)
      + (count(*) OVER (PARTITION BY model_name, constructor_nationality, score) - 1) / 2
      AS mid_rank
  FROM prediction_log LEFT JOIN constructors USING (constructor_id)
  WHERE true_label IN (0, 1) AND predicted_label IN (0, 1) AND isfinite(score)
)
SELECT model_name, constructor_nationality, count(*) AS predictions,
  count(*) FILTER (true_label = 1) AS podiums,
  count(*) FILTER (true_label = predicted_label) / predictions AS accuracy,
  (sum(mid_rank * true_label) - podiums * (podiums + 1) / 2)
    / nullif(podiums * (predictions - podiums), 0) AS roc_auc
FROM ranked GROUP BY model_name, constructor_nationality
