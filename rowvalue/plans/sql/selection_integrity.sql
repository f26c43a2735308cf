-- with: selection_files
-- Each file checked against its name and the current relation.
, t AS (SELECT DISTINCT row_id FROM tuples WHERE row_id IS NOT NULL)
SELECT file_name, split_part(regexp_extract(file_name, '[^/]*$'), '_', 1) AS method,
       CASE WHEN position('_T' IN file_name) > 0 AND regexp_matches(substr(file_name, position('_T' IN file_name) + 2), '^[0-9]')
            THEN CAST(regexp_extract(substr(file_name, position('_T' IN file_name) + 2), '^[0-9]+') AS INTEGER) END AS budget,
       count(*) AS rows, count(DISTINCT row_id) AS distinct_ids,
       count(DISTINCT row_id) FILTER (WHERE row_id NOT IN (SELECT row_id FROM t)) AS missing_ids,
       CASE WHEN budget IS NOT NULL THEN count(*) = budget END AS size_ok,
       (position('/' IN file_name) = 0 AND suffix(file_name, '.csv') AND position('timing' IN lower(file_name)) = 0) AS evaluated
FROM picked_rows GROUP BY file_name
