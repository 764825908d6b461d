-- Active tickers with exactly one stored day, with their landed rows and ok requests.
WITH one AS (
  SELECT ticker, min(trade_date) AS stored_date FROM daily_stock_price
  WHERE trade_date IS NOT NULL GROUP BY ticker HAVING count(DISTINCT trade_date) = 1
)
SELECT c.ticker, o.stored_date,
  (SELECT count(*) FROM landed_bars b WHERE b.ticker = c.ticker) AS n_landed,
  (SELECT count(*) FROM bar_requests r WHERE r.ticker = c.ticker AND r.outcome = 'ok') AS n_ok_requests
FROM company c JOIN one o ON o.ticker = c.ticker WHERE c.is_active
