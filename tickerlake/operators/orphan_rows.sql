-- Child rows whose parent is missing, per relation and child key.
SELECT 'price_company' AS relation, p.ticker AS key_text, count(*) AS n
FROM daily_stock_price p WHERE p.ticker IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM company c WHERE c.ticker = p.ticker)
GROUP BY p.ticker
UNION ALL
SELECT 'indicator_price', i.ticker || '|' || strftime(i.trade_date, '%Y-%m-%d'), count(*)
FROM daily_stock_indicator i WHERE i.ticker IS NOT NULL AND i.trade_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM daily_stock_price p
                  WHERE p.ticker = i.ticker AND p.trade_date = i.trade_date)
GROUP BY i.ticker, i.trade_date
UNION ALL
SELECT 'error_job', CAST(e.job_id AS VARCHAR), count(*)
FROM etl_error_log e WHERE e.job_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM etl_job_history j WHERE j.job_id = e.job_id)
GROUP BY e.job_id
