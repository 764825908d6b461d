-- Logged errors per job, step and type, beside the job's name and status.
SELECT e.job_id, e.pipeline_step, e.error_type, count(*) AS n_errors,
       count(DISTINCT e.ticker) AS n_tickers, min(e.occurred_at) AS first_at,
       any_value(j.job_name) AS job_name, any_value(j.job_status) AS job_status
FROM etl_error_log e LEFT JOIN etl_job_history j ON j.job_id = e.job_id
GROUP BY e.job_id, e.pipeline_step, e.error_type
