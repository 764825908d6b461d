-- Per stock run: rows, incomplete, kept, flagged invalid and zero-volume kept rows.
WITH b AS (
  SELECT run_id,
    (ticker IS NOT NULL AND bar_date IS NOT NULL
     AND open_px IS NOT NULL AND open_px::VARCHAR NOT ILIKE '%nan' AND high_px IS NOT NULL AND high_px::VARCHAR NOT ILIKE '%nan'
     AND low_px IS NOT NULL AND low_px::VARCHAR NOT ILIKE '%nan' AND close_px IS NOT NULL AND close_px::VARCHAR NOT ILIKE '%nan'
     AND adj_close_px IS NOT NULL AND adj_close_px::VARCHAR NOT ILIKE '%nan'
     AND volume IS NOT NULL AND volume::VARCHAR NOT ILIKE '%nan') AS ok,
    (open_px >= low_px AND open_px <= high_px AND close_px >= low_px AND close_px <= high_px) AS valid,
    volume
  FROM landed_bars
)
SELECT run_id, count(*) AS n_rows, count(*) FILTER (WHERE NOT ok) AS n_incomplete,
       count(*) FILTER (WHERE ok) AS n_kept,
       count(*) FILTER (WHERE ok AND NOT valid) AS n_invalid,
       count(*) FILTER (WHERE ok AND trunc(volume) = 0) AS n_zero_volume
FROM b GROUP BY run_id
