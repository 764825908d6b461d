-- Per stock run: tickers requested, tickers with clean landed rows, failed tickers, status.
WITH a AS (SELECT * FROM bar_requests WHERE attempt BETWEEN 1 AND 3),
res AS (
  SELECT run_id, ticker, bool_or(outcome = 'ok') AS any_ok FROM a GROUP BY run_id, ticker
), failed AS (
  SELECT run_id, count(*) AS bad FROM res WHERE NOT any_ok GROUP BY run_id
), clean AS (
  SELECT run_id, count(DISTINCT ticker) AS ok FROM landed_bars
  WHERE ticker IS NOT NULL AND bar_date IS NOT NULL
    AND open_px IS NOT NULL AND open_px::VARCHAR NOT ILIKE '%nan'
    AND high_px IS NOT NULL AND high_px::VARCHAR NOT ILIKE '%nan'
    AND low_px IS NOT NULL AND low_px::VARCHAR NOT ILIKE '%nan'
    AND close_px IS NOT NULL AND close_px::VARCHAR NOT ILIKE '%nan'
    AND adj_close_px IS NOT NULL AND adj_close_px::VARCHAR NOT ILIKE '%nan'
    AND volume IS NOT NULL AND volume::VARCHAR NOT ILIKE '%nan'
  GROUP BY run_id
), req AS (SELECT run_id, count(DISTINCT ticker) AS total FROM bar_requests GROUP BY run_id)
SELECT r.run_id, CAST(r.total AS INTEGER) AS total_record,
  CAST(coalesce(c.ok, 0) AS INTEGER) AS success_record,
  CAST(coalesce(f.bad, 0) AS INTEGER) AS failed_record,
  CASE WHEN coalesce(f.bad, 0) > 0 THEN 'partial_success' ELSE 'success' END AS job_status
FROM req r LEFT JOIN clean c USING (run_id) LEFT JOIN failed f USING (run_id)
