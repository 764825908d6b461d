-- Tickers of active companies.
SELECT ticker FROM company WHERE is_active
