-- Successful requests whose reported row count differs from the rows landed, and landed
-- requests without a successful request row.
WITH l AS (
  SELECT request_id, count(*) AS landed, count(DISTINCT bar_date) AS n_dates,
         min(run_id) AS run_id, min(ticker) AS ticker
  FROM landed_bars GROUP BY request_id
), r AS (SELECT * FROM bar_requests WHERE outcome = 'ok')
SELECT coalesce(r.request_id, l.request_id) AS request_id,
       coalesce(r.run_id, l.run_id) AS run_id, coalesce(r.ticker, l.ticker) AS ticker,
       r.row_count AS reported, coalesce(l.landed, 0) AS landed,
       coalesce(l.n_dates, 0) AS n_distinct_dates
FROM r FULL JOIN l ON r.request_id = l.request_id
WHERE (r.request_id IS NOT NULL AND r.row_count <> coalesce(l.landed, 0))
   OR r.request_id IS NULL
