SELECT * FROM race_results
QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY published_at DESC) = 1
