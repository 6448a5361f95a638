WITH classes AS (
  SELECT model_name, class_label,
    count(*) FILTER (true_label = class_label) AS true_rows,
    count(*) FILTER (predicted_label = class_label) AS predicted_rows,
    count(*) FILTER (true_label = class_label AND predicted_label = class_label) AS correct_rows,
    correct_rows / greatest(predicted_rows, 1) AS class_precision,
    correct_rows / greatest(true_rows, 1) AS class_recall,
    2 * correct_rows / greatest(true_rows + predicted_rows, 1) AS class_f1
  FROM (SELECT *, unnest([0, 1]) AS class_label FROM prediction_log)
  WHERE true_label IN (0, 1) AND predicted_label IN (0, 1)
  GROUP BY model_name, class_label
)
SELECT * FROM classes
