-- Distinct tickers and rows per stock run of the landing.
SELECT run_id, count(DISTINCT ticker) AS n_tickers, count(*) AS n_rows
FROM landed_bars GROUP BY run_id
