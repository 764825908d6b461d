-- Primary-key values occurring in two or more rows of the five stored tables.
SELECT 'daily_stock_price' AS table_name, ticker || '|' || strftime(trade_date, '%Y-%m-%d') AS key_text,
       count(*) AS n
FROM daily_stock_price WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
GROUP BY ticker, trade_date HAVING count(*) > 1
UNION ALL
SELECT 'daily_stock_indicator', ticker || '|' || strftime(trade_date, '%Y-%m-%d'), count(*)
FROM daily_stock_indicator WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
GROUP BY ticker, trade_date HAVING count(*) > 1
UNION ALL
SELECT 'company', ticker, count(*) FROM company WHERE ticker IS NOT NULL
GROUP BY ticker HAVING count(*) > 1
UNION ALL
SELECT 'etl_job_history', CAST(job_id AS VARCHAR), count(*) FROM etl_job_history
WHERE job_id IS NOT NULL GROUP BY job_id HAVING count(*) > 1
UNION ALL
SELECT 'etl_error_log', CAST(error_id AS VARCHAR), count(*) FROM etl_error_log
WHERE error_id IS NOT NULL GROUP BY error_id HAVING count(*) > 1
