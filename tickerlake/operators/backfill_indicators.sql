-- Six indicators per stored (ticker, trade_date), in exact integer arithmetic (DuckDB).
WITH ranked AS (
  SELECT ticker, trade_date, adj_close_price, volume,
         row_number() OVER (PARTITION BY ticker, trade_date
                            ORDER BY created_at DESC NULLS LAST) AS rn
  FROM daily_stock_price
  WHERE trade_date IS NOT NULL
), s AS (
  SELECT ticker, trade_date, CAST(adj_close_price * 10000 AS HUGEINT) AS u,
         CAST(volume AS HUGEINT) AS v
  FROM ranked WHERE rn = 1
), w AS (
  SELECT ticker, trade_date, u, v,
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
  SELECT ticker, trade_date,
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
FROM q
