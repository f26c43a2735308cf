-- with: selection_files
-- All pairwise Euclidean distances in the first method2_ file.
, f AS (SELECT min(file_name) AS fn FROM picked_rows WHERE starts_with(file_name, 'method2_') AND position('/' IN file_name) = 0),
r AS (SELECT p.* FROM picked_rows p, f WHERE p.file_name = f.fn AND col_1 IS NOT NULL AND col_2 IS NOT NULL AND col_3 IS NOT NULL AND col_4 IS NOT NULL AND col_5 IS NOT NULL AND col_6 IS NOT NULL)
SELECT a.row_id AS row_a, b.row_id AS row_b,
       sqrt((a.col_1-b.col_1)^2 + (a.col_2-b.col_2)^2 + (a.col_3-b.col_3)^2 + (a.col_4-b.col_4)^2 + (a.col_5-b.col_5)^2 + (a.col_6-b.col_6)^2) AS distance
FROM r a JOIN r b ON a.row_id < b.row_id
