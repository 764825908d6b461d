-- Sample deviation of the last 20 and 60 daily returns, from exact sums of millionths.
WITH s AS (
  SELECT * FROM daily_stock_price WHERE trade_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY created_at DESC NULLS LAST) = 1
), p AS (
  SELECT ticker, trade_date, CAST(adj_close_price * 10000 AS HUGEINT) AS u,
         lag(CAST(adj_close_price * 10000 AS HUGEINT)) OVER (PARTITION BY ticker ORDER BY trade_date) AS b
  FROM s
), q AS (
  SELECT ticker, trade_date, CASE WHEN b <> 0 THEN
    (CASE WHEN (u < b) <> (b < 0) THEN -1 ELSE 1 END) * ((2000000 * abs(u - b) + abs(b)) // (2 * abs(b))) END AS r
  FROM p
), x AS (
  SELECT ticker, trade_date, CASE WHEN abs(r) < 10000000000 THEN r END AS r FROM q
)
SELECT ticker, trade_date,
  CASE WHEN count(r) OVER a = 20 THEN
    sqrt(CAST(20 * sum(r * r) OVER a - (sum(r) OVER a) * (sum(r) OVER a) AS DOUBLE) / 380) / 1000000 END AS vol20,
  CASE WHEN count(r) OVER c = 60 THEN
    sqrt(CAST(60 * sum(r * r) OVER c - (sum(r) OVER c) * (sum(r) OVER c) AS DOUBLE) / 3540) / 1000000 END AS vol60
FROM x
WINDOW a AS (PARTITION BY ticker ORDER BY trade_date ROWS 19 PRECEDING),
       c AS (PARTITION BY ticker ORDER BY trade_date ROWS 59 PRECEDING)
