-- Mean daily return, rises and falls of each sector and day.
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
SELECT trade_date, sector, count(*) AS n_tickers,
  CAST(sign(sum(r)) * ((2 * abs(sum(r)) + count(*)) // (2 * count(*))) * 0.000001 AS DECIMAL(10, 6)) AS avg_return,
  count(*) FILTER (r > 0) AS n_up, count(*) FILTER (r < 0) AS n_down
FROM x JOIN company USING (ticker)
WHERE r IS NOT NULL
GROUP BY trade_date, sector
