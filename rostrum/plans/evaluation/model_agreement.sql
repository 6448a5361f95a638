WITH verdicts AS (
  SELECT model_name, result_id, predicted_label, true_label = predicted_label AS is_right
  FROM prediction_log WHERE true_label IN (0, 1) AND predicted_label IN (0, 1)
  QUALIFY row_number() OVER (
    PARTITION BY model_name, result_id ORDER BY scored_at DESC, prediction_id DESC
  ) = 1
)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS shared_entries,
  count(*) FILTER (a.is_right AND b.is_right) AS both_right,
  count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
  count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
  count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
  count(*) FILTER (a.predicted_label = b.predicted_label) / shared_entries AS agreement,
  (only_a_right - only_b_right) / shared_entries AS accuracy_gap
FROM verdicts a JOIN verdicts b ON a.result_id = b.result_id AND a.model_name < b.model_name
GROUP BY a.model_name, b.model_name
