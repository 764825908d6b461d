-- Second-newest distinct stored trade date per ticker.
WITH d AS (
  SELECT DISTINCT ticker, trade_date FROM daily_stock_price WHERE trade_date IS NOT NULL
), r AS (
  SELECT ticker, trade_date,
         row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS rn
  FROM d
)
SELECT ticker, trade_date AS refresh_start_date FROM r WHERE rn = 2
