-- Fetch responses first landed 24 hours or more after their run started.
WITH q AS (
  SELECT request_id, min(run_id) AS run_id, min(ticker) AS ticker,
         min(landed_at) AS first_landed_at
  FROM landed_bars GROUP BY request_id
)
SELECT q.request_id, q.run_id, q.ticker, q.first_landed_at, j.started_at,
       (epoch_us(q.first_landed_at) - epoch_us(j.started_at)) / 3600000000.0 AS hours_late
FROM q JOIN etl_job_history j ON j.job_id = q.run_id
WHERE (epoch_us(q.first_landed_at) - epoch_us(j.started_at)) >= 24 * 3600000000
