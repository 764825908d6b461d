-- Per company run and ticker: the first successful lookup, else the last failed one.
WITH a AS (SELECT * FROM profile_responses WHERE attempt BETWEEN 1 AND 3),
ok AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, ticker
                               ORDER BY attempt, requested_at, response_id) AS rn
  FROM a WHERE payload IS NOT NULL
), last AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, ticker
                               ORDER BY attempt DESC, requested_at, response_id) AS rn
  FROM a
), keys AS (SELECT DISTINCT run_id, ticker FROM a)
SELECT k.run_id, k.ticker,
  CASE WHEN o.response_id IS NOT NULL THEN 'ok' ELSE 'failed' END AS outcome,
  CASE WHEN o.response_id IS NOT NULL THEN o.attempt ELSE l.attempt END AS attempt,
  o.payload AS payload,
  CASE WHEN o.response_id IS NULL THEN l.error_type END AS error_type,
  CASE WHEN o.response_id IS NULL THEN l.error_msg END AS error_msg
FROM keys k
LEFT JOIN ok o ON o.run_id = k.run_id AND o.ticker = k.ticker AND o.rn = 1
LEFT JOIN last l ON l.run_id = k.run_id AND l.ticker = k.ticker AND l.rn = 1
