WITH scored AS (
  SELECT * FROM prediction_log WHERE isfinite(score)
  QUALIFY row_number() OVER (
    PARTITION BY model_name, race_id, result_id ORDER BY scored_at DESC, prediction_id DESC
  ) = 1
), picks AS (
  SELECT model_name, race_id,
    row_number() OVER (PARTITION BY model_name, race_id ORDER BY score DESC, result_id)::INTEGER
      AS place,
    result_id, score, true_label
  FROM scored QUALIFY place <= 3
)
SELECT *,
  count(*) FILTER (true_label = 1) OVER (PARTITION BY model_name, race_id)::INTEGER AS race_hits
FROM picks
