-- Per stock run and ticker: first ok attempt, else the last failed or empty attempt.
WITH a AS (SELECT * FROM bar_requests WHERE attempt BETWEEN 1 AND 3),
ok AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, ticker
                               ORDER BY attempt, requested_at, request_id) AS rn
  FROM a WHERE outcome = 'ok'
), last AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, ticker
                               ORDER BY attempt DESC, requested_at, request_id) AS rn
  FROM a
), keys AS (SELECT DISTINCT run_id, ticker FROM a)
SELECT k.run_id, k.ticker,
  CASE WHEN o.request_id IS NOT NULL THEN 'ok' ELSE 'failed' END AS outcome,
  coalesce(o.attempt, l.attempt) AS attempt,
  CASE WHEN o.request_id IS NOT NULL THEN o.request_id ELSE l.request_id END AS request_id,
  CASE WHEN o.request_id IS NOT NULL THEN o.row_count ELSE l.row_count END AS row_count,
  CASE WHEN o.request_id IS NOT NULL THEN NULL
       WHEN l.outcome = 'empty' THEN 'NoDataReturned' ELSE l.error_type END AS error_type,
  CASE WHEN o.request_id IS NOT NULL THEN NULL
       WHEN l.outcome = 'empty' THEN 'no data returned from vendor' ELSE l.error_msg END AS error_msg
FROM keys k
LEFT JOIN ok o ON o.run_id = k.run_id AND o.ticker = k.ticker AND o.rn = 1
LEFT JOIN last l ON l.run_id = k.run_id AND l.ticker = k.ticker AND l.rn = 1
