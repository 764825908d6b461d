-- Landed bars under stored column names, values unchanged.
SELECT request_id, run_id, landed_at, ticker, bar_date AS trade_date, open_px AS open_price,
       high_px AS high_price, low_px AS low_price, close_px AS close_price,
       adj_close_px AS adj_close_price, volume
FROM landed_bars
