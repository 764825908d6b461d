-- Tickers with failed stock runs: runs, failed runs, longest failing streak, last error type.
WITH a AS (SELECT * FROM bar_requests WHERE attempt BETWEEN 1 AND 3),
res AS (SELECT run_id, ticker, bool_or(outcome = 'ok') AS ok FROM a GROUP BY run_id, ticker),
last AS (
  SELECT run_id, ticker,
         CASE WHEN outcome = 'empty' THEN 'NoDataReturned' ELSE error_type END AS error_type,
         row_number() OVER (PARTITION BY run_id, ticker
                            ORDER BY attempt DESC, requested_at, request_id) AS rn
  FROM a
), r AS (
  SELECT res.run_id, res.ticker, res.ok, l.error_type,
         row_number() OVER (PARTITION BY res.ticker ORDER BY res.run_id)
         - row_number() OVER (PARTITION BY res.ticker, res.ok ORDER BY res.run_id) AS island
  FROM res JOIN last l ON l.run_id = res.run_id AND l.ticker = res.ticker AND l.rn = 1
), streak AS (
  SELECT ticker, max(n) AS longest FROM (
    SELECT ticker, island, count(*) AS n FROM r WHERE NOT ok GROUP BY ticker, island)
  GROUP BY ticker
)
SELECT r.ticker, count(*) AS n_runs, count(*) FILTER (WHERE NOT r.ok) AS n_failed_runs,
       CAST(any_value(s.longest) AS INTEGER) AS longest_streak,
       arg_max(r.error_type, r.run_id) FILTER (WHERE NOT r.ok) AS last_error_type
FROM r JOIN streak s ON s.ticker = r.ticker
GROUP BY r.ticker
