-- The newest stored row of each ticker and day that keeps every price rule and has a company.
WITH flagged AS (
  SELECT * REPLACE (coalesce(open_price >= low_price AND open_price <= high_price
                             AND close_price >= low_price AND close_price <= high_price, false) AS ohlc_valid)
  FROM daily_stock_price
)
SELECT ticker, trade_date, open_price, high_price, low_price, close_price, adj_close_price, volume,
       ohlc_valid, created_at
FROM flagged
WHERE ticker IN (SELECT ticker FROM company) AND length(ticker) <= 10
  AND trade_date IS NOT NULL AND created_at IS NOT NULL
  AND open_price >= 0 AND low_price >= 0 AND close_price >= 0 AND adj_close_price >= 0 AND volume >= 0
  AND high_price >= low_price
QUALIFY row_number() OVER (
  PARTITION BY ticker, trade_date
  ORDER BY created_at DESC, open_price DESC, high_price DESC, low_price DESC, close_price DESC,
           adj_close_price DESC, volume DESC) = 1
