-- Stored indicator rows breaking a storage rule.
WITH r AS (
  SELECT ticker, trade_date, 'required' AS rule FROM daily_stock_indicator
  WHERE ticker IS NULL OR trade_date IS NULL OR created_at IS NULL
  UNION ALL
  SELECT ticker, trade_date, 'ticker_length' FROM daily_stock_indicator WHERE length(ticker) > 10
)
SELECT ticker, trade_date, rule, count(*) AS n FROM r GROUP BY ticker, trade_date, rule
