-- Company rows breaking the dimension's rules on required values and text lengths.
WITH r AS (
  SELECT ticker, 'required' AS rule FROM company
  WHERE ticker IS NULL OR company_name IS NULL OR is_active IS NULL
  UNION ALL SELECT ticker, 'ticker_length' FROM company WHERE length(ticker) > 10
  UNION ALL SELECT ticker, 'name_length' FROM company WHERE length(company_name) > 200
  UNION ALL SELECT ticker, 'sector_length' FROM company WHERE length(sector) > 100
  UNION ALL SELECT ticker, 'industry_length' FROM company WHERE length(industry) > 100
  UNION ALL SELECT ticker, 'country_length' FROM company WHERE length(country) > 50
  UNION ALL SELECT ticker, 'exchange_length' FROM company WHERE length(exchange) > 50
)
SELECT ticker, rule, count(*) AS n FROM r GROUP BY ticker, rule
