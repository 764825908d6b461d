-- Planned tickers with no landed row at all.
SELECT c.ticker, 'extract' AS pipeline_step, 'extract_daily_stock_info' AS task_name,
       'NoDataReturned' AS error_type, 'no data returned from vendor' AS error_msg
FROM company c
WHERE c.is_active AND c.ticker NOT IN (SELECT ticker FROM landed_bars WHERE ticker IS NOT NULL)
