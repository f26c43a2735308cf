-- with: selection_files
-- Evaluation of every evaluated file against the first method1_ file (compare_selections).
, u AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY row_id, col_1, col_2, col_3, col_4, col_5, col_6) AS k,
          sqrt(col_1^2 + col_2^2 + col_3^2 + col_4^2 + col_5^2 + col_6^2) AS nrm
   FROM sel WHERE col_1 IS NOT NULL AND col_2 IS NOT NULL AND col_3 IS NOT NULL AND col_4 IS NOT NULL AND col_5 IS NOT NULL AND col_6 IS NOT NULL),
pr AS (SELECT a.file_name, count(*) AS pairs,
       sum(sqrt((a.col_1-b.col_1)^2 + (a.col_2-b.col_2)^2 + (a.col_3-b.col_3)^2 + (a.col_4-b.col_4)^2 + (a.col_5-b.col_5)^2 + (a.col_6-b.col_6)^2)) AS s
FROM u a JOIN u b ON a.file_name = b.file_name AND a.k < b.k GROUP BY a.file_name),
ids AS (SELECT DISTINCT file_name, row_id FROM sel),
base AS (SELECT DISTINCT row_id FROM picked_rows WHERE file_name = (SELECT min(file_name) FROM sel WHERE starts_with(file_name, 'method1_')))
SELECT split_part(f.file_name, '_', 1) AS method, f.file_name AS file, f.rows, f.imp_mean,
       coalesce(pr.s / pr.pairs, 0.0) AS diversity, f.imp_mean * coalesce(pr.s / pr.pairs, 0.0) AS imp_Rprime,
       coalesce((SELECT count(*) FROM ids i JOIN base b ON i.row_id = b.row_id WHERE i.file_name = f.file_name)
              / nullif((SELECT count(*) FROM (SELECT row_id FROM ids WHERE file_name = f.file_name UNION SELECT row_id FROM base)), 0), 0.0) AS jaccard
FROM (SELECT file_name, count(*) AS rows, avg(pop) AS imp_mean FROM sel GROUP BY file_name) f
LEFT JOIN pr ON f.file_name = pr.file_name
