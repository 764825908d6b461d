-- Job history rows breaking the audit table's rules.
WITH r AS (
  SELECT job_id, 'required' AS rule FROM etl_job_history
  WHERE job_id IS NULL OR job_name IS NULL OR started_at IS NULL OR job_status IS NULL
  UNION ALL SELECT job_id, 'status_domain' FROM etl_job_history
  WHERE job_status NOT IN ('running', 'success', 'failed', 'partial_success')
  UNION ALL SELECT job_id, 'time_order' FROM etl_job_history WHERE ended_at < started_at
  UNION ALL SELECT job_id, 'name_length' FROM etl_job_history WHERE length(job_name) > 100
)
SELECT job_id, rule, count(*) AS n FROM r GROUP BY job_id, rule
