-- Stored price rows breaking a storage rule, counted per (ticker, trade_date, rule).
WITH r AS (
  SELECT ticker, trade_date, 'required' AS rule FROM daily_stock_price
  WHERE ticker IS NULL OR trade_date IS NULL OR open_price IS NULL OR high_price IS NULL
     OR low_price IS NULL OR close_price IS NULL OR adj_close_price IS NULL OR volume IS NULL
     OR ohlc_valid IS NULL OR created_at IS NULL
  UNION ALL
  SELECT ticker, trade_date, 'non_negative' FROM daily_stock_price
  WHERE open_price < 0 OR high_price < 0 OR low_price < 0 OR close_price < 0
     OR adj_close_price < 0 OR volume < 0
  UNION ALL
  SELECT ticker, trade_date, 'high_low' FROM daily_stock_price WHERE high_price < low_price
  UNION ALL
  SELECT ticker, trade_date, 'envelope' FROM daily_stock_price
  WHERE ohlc_valid AND (low_price > open_price OR low_price > high_price OR low_price > close_price
                        OR high_price < open_price OR high_price < close_price)
  UNION ALL
  SELECT ticker, trade_date, 'ticker_length' FROM daily_stock_price WHERE length(ticker) > 10
)
SELECT ticker, trade_date, rule, count(*) AS n FROM r GROUP BY ticker, trade_date, rule
