WITH clean AS (
  SELECT ticker, CAST(substr(bar_date, 1, 10) AS DATE) AS trade_date, landed_at, request_id,
         open_px AS open_price, high_px AS high_price, low_px AS low_price, close_px AS close_price,
         adj_close_px AS adj_close_price, CAST(trunc(volume) AS BIGINT) AS volume,
         open_px BETWEEN low_px AND high_px AND close_px BETWEEN low_px AND high_px AS ohlc_valid
  FROM landed_bars
  WHERE ticker IS NOT NULL AND bar_date IS NOT NULL
    AND NOT (open_px IS NULL OR open_px::VARCHAR ILIKE '%nan')
    AND NOT (high_px IS NULL OR high_px::VARCHAR ILIKE '%nan')
    AND NOT (low_px IS NULL OR low_px::VARCHAR ILIKE '%nan')
    AND NOT (close_px IS NULL OR close_px::VARCHAR ILIKE '%nan')
    AND NOT (adj_close_px IS NULL OR adj_close_px::VARCHAR ILIKE '%nan')
    AND NOT (volume IS NULL OR volume::VARCHAR ILIKE '%nan')
), landings AS (
  SELECT * FROM clean
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date, landed_at ORDER BY request_id DESC) = 1
), compared AS (
  SELECT *, row(open_price, high_price, low_price, close_price, adj_close_price, volume) AS v,
         lag(v) OVER (PARTITION BY ticker, trade_date ORDER BY landed_at) AS before
  FROM landings
)
SELECT ticker, trade_date, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY ticker, trade_date ORDER BY landed_at) AS valid_to,
       open_price, high_price, low_price, close_price, adj_close_price, volume, ohlc_valid
FROM compared
WHERE before IS NULL OR v <> before
