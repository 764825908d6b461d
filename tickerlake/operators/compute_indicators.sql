-- Indicators of the refresh batch's rows over all stored rows of incremental tickers
-- overlaid by the batch (the batch alone for backfill tickers), in integer arithmetic.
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
, stored AS (
  SELECT ticker, trade_date, adj_close_price, volume,
         row_number() OVER (PARTITION BY ticker, trade_date ORDER BY created_at DESC NULLS LAST) AS k
  FROM daily_stock_price
  WHERE trade_date IS NOT NULL
    AND ticker IN (SELECT ticker FROM plan WHERE load_mode = 'incremental')
), s AS (
  SELECT ticker, trade_date, CAST(CAST(adj_close_price AS DECIMAL(12, 4)) * 10000 AS HUGEINT) AS u,
         CAST(volume AS HUGEINT) AS v, TRUE AS is_new
  FROM batch
  UNION ALL
  SELECT st.ticker, st.trade_date, CAST(st.adj_close_price * 10000 AS HUGEINT),
         CAST(st.volume AS HUGEINT), FALSE
  FROM stored st
  WHERE st.k = 1 AND NOT EXISTS (
    SELECT 1 FROM batch b WHERE b.ticker = st.ticker AND b.trade_date = st.trade_date)
), w AS (
  SELECT ticker, trade_date, u, v, is_new,
    lag(u) OVER o AS pu, lag(v) OVER o AS pv,
    sum(u) OVER (o ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s5,
    count(u) OVER (o ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS c5,
    sum(u) OVER (o ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s20,
    count(u) OVER (o ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS c20,
    sum(u) OVER (o ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS s60,
    count(u) OVER (o ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS c60,
    sum(u) OVER (o ROWS BETWEEN 119 PRECEDING AND CURRENT ROW) AS s120,
    count(u) OVER (o ROWS BETWEEN 119 PRECEDING AND CURRENT ROW) AS c120
  FROM s
  WINDOW o AS (PARTITION BY ticker ORDER BY trade_date)
), q AS (
  SELECT ticker, trade_date, is_new,
    CASE WHEN pu <> 0 THEN (CASE WHEN (u - pu < 0) <> (pu < 0) THEN -1 ELSE 1 END)
         * ((2 * abs(u - pu) * 1000000 + abs(pu)) // (2 * abs(pu))) END AS r,
    CASE WHEN pv <> 0 THEN (CASE WHEN (v - pv < 0) <> (pv < 0) THEN -1 ELSE 1 END)
         * ((2 * abs(v - pv) * 10000 + abs(pv)) // (2 * abs(pv))) END AS vc,
    CASE WHEN c5 = 5 THEN sign(s5) * ((2 * abs(s5) + 5) // 10) END AS m5,
    CASE WHEN c20 = 20 THEN sign(s20) * ((2 * abs(s20) + 20) // 40) END AS m20,
    CASE WHEN c60 = 60 THEN sign(s60) * ((2 * abs(s60) + 60) // 120) END AS m60,
    CASE WHEN c120 = 120 THEN sign(s120) * ((2 * abs(s120) + 120) // 240) END AS m120
  FROM w
)
SELECT ticker, trade_date,
  TRY_CAST(CAST(r AS DECIMAL(38, 0)) * 0.000001 AS DECIMAL(10, 6)) AS daily_return,
  TRY_CAST(CAST(vc AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(12, 4)) AS volume_change_rate,
  TRY_CAST(CAST(m5 AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(12, 4)) AS ma5,
  TRY_CAST(CAST(m20 AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(12, 4)) AS ma20,
  TRY_CAST(CAST(m60 AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(12, 4)) AS ma60,
  TRY_CAST(CAST(m120 AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(12, 4)) AS ma120
FROM q WHERE is_new
