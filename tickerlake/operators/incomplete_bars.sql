-- Landed rows with a missing required field, naming the fields in order.
SELECT request_id, run_id, ticker, bar_date AS date_text,
  concat_ws(',',
    CASE WHEN ticker IS NULL THEN 'ticker' END,
    CASE WHEN bar_date IS NULL THEN 'bar_date' END,
    CASE WHEN open_px IS NULL OR open_px::VARCHAR ILIKE '%nan' THEN 'open_px' END,
    CASE WHEN high_px IS NULL OR high_px::VARCHAR ILIKE '%nan' THEN 'high_px' END,
    CASE WHEN low_px IS NULL OR low_px::VARCHAR ILIKE '%nan' THEN 'low_px' END,
    CASE WHEN close_px IS NULL OR close_px::VARCHAR ILIKE '%nan' THEN 'close_px' END,
    CASE WHEN adj_close_px IS NULL OR adj_close_px::VARCHAR ILIKE '%nan' THEN 'adj_close_px' END,
    CASE WHEN volume IS NULL OR volume::VARCHAR ILIKE '%nan' THEN 'volume' END) AS missing
FROM landed_bars
WHERE ticker IS NULL OR bar_date IS NULL
   OR open_px IS NULL OR open_px::VARCHAR ILIKE '%nan' OR high_px IS NULL OR high_px::VARCHAR ILIKE '%nan'
   OR low_px IS NULL OR low_px::VARCHAR ILIKE '%nan' OR close_px IS NULL OR close_px::VARCHAR ILIKE '%nan'
   OR adj_close_px IS NULL OR adj_close_px::VARCHAR ILIKE '%nan' OR volume IS NULL OR volume::VARCHAR ILIKE '%nan'
