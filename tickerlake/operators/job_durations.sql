-- Runs per job name and status, unfinished runs, mean and max duration in seconds.
SELECT job_name, job_status, count(*) AS n_runs,
       count(*) FILTER (WHERE ended_at IS NULL) AS n_unfinished,
       avg((epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0) AS avg_seconds,
       max((epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0) AS max_seconds
FROM etl_job_history GROUP BY job_name, job_status
