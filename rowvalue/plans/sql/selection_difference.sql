-- with: selection_files
-- Rows of the first method2_ file absent from the first method1_ file.
, fa AS (SELECT min(file_name) AS fn FROM picked_rows WHERE starts_with(file_name, 'method2_') AND position('/' IN file_name) = 0),
fb AS (SELECT min(file_name) AS fn FROM picked_rows WHERE starts_with(file_name, 'method1_') AND position('/' IN file_name) = 0)
SELECT row_id, any_value(pop) AS pop, any_value(importance) AS importance FROM picked_rows, fa
WHERE file_name = fa.fn AND row_id NOT IN (SELECT row_id FROM picked_rows, fb WHERE file_name = fb.fn)
GROUP BY row_id
