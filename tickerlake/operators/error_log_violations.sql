-- Error log rows breaking the audit table's rules.
WITH r AS (
  SELECT error_id, 'required' AS rule FROM etl_error_log
  WHERE error_id IS NULL OR job_id IS NULL OR pipeline_step IS NULL OR task_name IS NULL
     OR error_type IS NULL OR error_msg IS NULL OR occurred_at IS NULL
  UNION ALL SELECT error_id, 'step_domain' FROM etl_error_log
  WHERE pipeline_step NOT IN ('extract', 'transform', 'load')
  UNION ALL SELECT error_id, 'ticker_length' FROM etl_error_log WHERE length(ticker) > 10
)
SELECT error_id, rule, count(*) AS n FROM r GROUP BY error_id, rule
