-- The refresh batch: newest complete landing per day of planned tickers, from the start date.
WITH cl AS (
  SELECT ticker, CAST(substr(bar_date, 1, 10) AS DATE) AS trade_date,
         open_px AS open_price, high_px AS high_price, low_px AS low_price,
         close_px AS close_price, adj_close_px AS adj_close_price,
         CAST(trunc(volume) AS BIGINT) AS volume,
         (open_px >= low_px AND open_px <= high_px AND close_px >= low_px
          AND close_px <= high_px) AS ohlc_valid,
         landed_at, request_id
  FROM landed_bars
  WHERE ticker IS NOT NULL AND bar_date IS NOT NULL
    AND open_px IS NOT NULL AND open_px::VARCHAR NOT ILIKE '%nan'
    AND high_px IS NOT NULL AND high_px::VARCHAR NOT ILIKE '%nan'
    AND low_px IS NOT NULL AND low_px::VARCHAR NOT ILIKE '%nan'
    AND close_px IS NOT NULL AND close_px::VARCHAR NOT ILIKE '%nan'
    AND adj_close_px IS NOT NULL AND adj_close_px::VARCHAR NOT ILIKE '%nan'
    AND volume IS NOT NULL AND volume::VARCHAR NOT ILIKE '%nan'
), d AS (
  SELECT DISTINCT ticker, trade_date FROM daily_stock_price WHERE trade_date IS NOT NULL
), rk AS (
  SELECT ticker, trade_date,
         row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS rn
  FROM d
), plan AS (
  SELECT c.ticker, coalesce(rk.trade_date, DATE '2015-01-01') AS start_date,
         CASE WHEN rk.trade_date IS NULL THEN 'backfill' ELSE 'incremental' END AS load_mode
  FROM company c LEFT JOIN rk ON rk.ticker = c.ticker AND rk.rn = 2
  WHERE c.is_active
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, trade_date
                               ORDER BY landed_at DESC, request_id DESC) AS k
  FROM cl
), batch AS (
  SELECT l.ticker, l.trade_date, l.open_price, l.high_price, l.low_price, l.close_price,
         l.adj_close_price, l.volume, l.ohlc_valid
  FROM latest l JOIN plan p ON p.ticker = l.ticker
  WHERE l.k = 1 AND l.trade_date >= p.start_date
)
SELECT * FROM batch
