-- Start date and load mode of every active ticker.
WITH d AS (
  SELECT DISTINCT ticker, trade_date FROM daily_stock_price WHERE trade_date IS NOT NULL
), r AS (
  SELECT ticker, trade_date,
         row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS rn
  FROM d
), s AS (SELECT ticker, trade_date AS refresh_start_date FROM r WHERE rn = 2)
SELECT c.ticker, coalesce(s.refresh_start_date, DATE '2015-01-01') AS start_date,
       CASE WHEN s.refresh_start_date IS NULL THEN 'backfill' ELSE 'incremental' END AS load_mode
FROM company c LEFT JOIN s ON c.ticker = s.ticker
WHERE c.is_active
