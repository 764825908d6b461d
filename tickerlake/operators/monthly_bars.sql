-- One bar for each ticker and month, with the return on the previous bar.
WITH s AS (
  SELECT * FROM daily_stock_price WHERE trade_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY created_at DESC NULLS LAST) = 1
), m AS (
  SELECT ticker, CAST(date_trunc('month', trade_date) AS DATE) AS month, count(*) AS n_days,
    (list(open_price ORDER BY trade_date))[1] AS open_price,
    max(high_price) AS high_price, min(low_price) AS low_price,
    (list(close_price ORDER BY trade_date))[-1] AS close_price,
    (list(adj_close_price ORDER BY trade_date))[-1] AS adj_close_price, sum(volume) AS volume
  FROM s GROUP BY ALL
), p AS (
  SELECT *, CAST(adj_close_price * 10000 AS HUGEINT) AS u,
    lag(CAST(adj_close_price * 10000 AS HUGEINT)) OVER (PARTITION BY ticker ORDER BY month) AS b
  FROM m
)
SELECT ticker, month, n_days, open_price, high_price, low_price, close_price, adj_close_price,
  TRY_CAST(volume AS BIGINT) AS volume,
  TRY_CAST(CAST(CASE WHEN b <> 0 THEN (CASE WHEN (u < b) <> (b < 0) THEN -1 ELSE 1 END)
    * ((2000000 * abs(u - b) + abs(b)) // (2 * abs(b))) END AS DECIMAL(38, 0)) * 0.000001
    AS DECIMAL(10, 6)) AS monthly_return
FROM p
