-- Stored error log plus one extract error per failed (run, ticker); new ids ranked per run.
WITH a AS (SELECT * FROM bar_requests WHERE attempt BETWEEN 1 AND 3),
res AS (SELECT run_id, ticker FROM a GROUP BY run_id, ticker HAVING NOT bool_or(outcome = 'ok')),
last AS (
  SELECT a.*, row_number() OVER (PARTITION BY a.run_id, a.ticker
                                 ORDER BY attempt DESC, requested_at, request_id) AS rn
  FROM a JOIN res USING (run_id, ticker)
), e AS (
  SELECT run_id AS job_id, ticker, 'extract' AS pipeline_step,
         'extract_daily_stock_info' AS task_name,
         CASE WHEN outcome = 'empty' THEN 'NoDataReturned' ELSE error_type END AS error_type,
         CASE WHEN outcome = 'empty' THEN 'no data returned from vendor' ELSE error_msg END AS error_msg,
         requested_at AS occurred_at
  FROM last WHERE rn = 1
), base AS (SELECT coalesce(max(error_id), 0) AS m FROM etl_error_log)
SELECT error_id, job_id, ticker, pipeline_step, task_name, error_type, error_msg, occurred_at
FROM etl_error_log
UNION ALL
SELECT (SELECT m FROM base) + row_number() OVER (ORDER BY job_id, ticker, error_type, occurred_at, error_msg),
       job_id, ticker, pipeline_step, task_name, error_type, error_msg, occurred_at
FROM e
