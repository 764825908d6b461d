-- Complete landed bars as typed price rows, repeats kept.
SELECT ticker, CAST(substr(bar_date, 1, 10) AS DATE) AS trade_date,
       open_px AS open_price, high_px AS high_price, low_px AS low_price,
       close_px AS close_price, adj_close_px AS adj_close_price,
       CAST(trunc(volume) AS BIGINT) AS volume,
       (open_px >= low_px AND open_px <= high_px AND close_px >= low_px
        AND close_px <= high_px) AS ohlc_valid
FROM landed_bars
WHERE ticker IS NOT NULL AND bar_date IS NOT NULL
  AND open_px IS NOT NULL AND open_px::VARCHAR NOT ILIKE '%nan' AND high_px IS NOT NULL AND high_px::VARCHAR NOT ILIKE '%nan'
  AND low_px IS NOT NULL AND low_px::VARCHAR NOT ILIKE '%nan' AND close_px IS NOT NULL AND close_px::VARCHAR NOT ILIKE '%nan'
  AND adj_close_px IS NOT NULL AND adj_close_px::VARCHAR NOT ILIKE '%nan'
  AND volume IS NOT NULL AND volume::VARCHAR NOT ILIKE '%nan'
