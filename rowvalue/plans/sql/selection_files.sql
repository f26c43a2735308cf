-- Shared definitions for saved selections, written for DuckDB over picked_rows and tuples.
--   sel   rows of the files an evaluation reads: top-level, lower-case .csv, no 'timing'
WITH sel AS (SELECT * FROM picked_rows WHERE position('/' IN file_name) = 0 AND suffix(file_name, '.csv') AND position('timing' IN lower(file_name)) = 0)
