-- Newest 121 stored rows (latest created_at per date) of each incremental ticker.
WITH d AS (
  SELECT DISTINCT ticker, trade_date FROM daily_stock_price WHERE trade_date IS NOT NULL
), r AS (
  SELECT ticker, trade_date,
         row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS rn
  FROM d
), inc AS (
  SELECT c.ticker FROM company c JOIN r ON c.ticker = r.ticker AND r.rn = 2 WHERE c.is_active
), one AS (
  SELECT p.ticker, p.trade_date, p.adj_close_price, p.volume,
         row_number() OVER (PARTITION BY p.ticker, p.trade_date
                            ORDER BY p.created_at DESC NULLS LAST) AS k
  FROM daily_stock_price p WHERE p.ticker IN (SELECT ticker FROM inc)
), t AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS n
  FROM one WHERE k = 1
)
SELECT ticker, trade_date, adj_close_price, volume FROM t WHERE n <= 121
