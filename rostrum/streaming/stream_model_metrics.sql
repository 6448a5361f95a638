WITH windowed AS (
  SELECT *, floor(epoch(scored_at) / 604800) - unnest(range(4)) AS first_week
  FROM (SELECT DISTINCT * FROM prediction_log)
), classes AS (
  SELECT model_name, first_week, class_label,
    count(*) FILTER (true_label = class_label) AS true_rows,
    count(*) FILTER (predicted_label = class_label) AS predicted_rows,
    count(*) FILTER (true_label = class_label AND predicted_label = class_label) AS correct_rows,
    correct_rows / greatest(predicted_rows, 1) AS class_precision,
    correct_rows / greatest(true_rows, 1) AS class_recall,
    2 * correct_rows / greatest(true_rows + predicted_rows, 1) AS class_f1
  FROM (SELECT *, unnest([0, 1]) AS class_label FROM windowed)
  WHERE true_label IN (0, 1) AND predicted_label IN (0, 1)
  GROUP BY model_name, first_week, class_label
)
SELECT model_name, to_timestamp(first_week * 604800) AS window_start,
  sum(true_rows)::BIGINT AS predictions, sum(correct_rows) / predictions AS accuracy,
  sum(true_rows * class_precision) / predictions AS weighted_precision,
  sum(true_rows * class_f1) / predictions AS weighted_f1
FROM classes GROUP BY model_name, first_week
