-- with: selection_files
-- Overlap of distinct row ids for every pair of evaluated files.
, ids AS (SELECT DISTINCT file_name, row_id FROM sel),
fl AS (SELECT file_name, count(*) AS n FROM ids GROUP BY file_name),
sh AS (SELECT x.file_name AS fa, y.file_name AS fb, count(*) AS shared
       FROM ids x JOIN ids y ON x.row_id = y.row_id AND x.file_name < y.file_name GROUP BY 1, 2)
SELECT a.file_name AS file_a, b.file_name AS file_b, coalesce(sh.shared, 0) AS shared,
       a.n + b.n - coalesce(sh.shared, 0) AS either,
       coalesce(coalesce(sh.shared, 0) / nullif(a.n + b.n - coalesce(sh.shared, 0), 0), 0.0) AS jaccard
FROM fl a JOIN fl b ON a.file_name < b.file_name
LEFT JOIN sh ON sh.fa = a.file_name AND sh.fb = b.file_name
