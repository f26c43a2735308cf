-- with: selection_files
-- Mean pairwise cosine distance within each saved file, zeros included.
, u AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY row_id, col_1, col_2, col_3, col_4, col_5, col_6) AS k,
          sqrt(col_1^2 + col_2^2 + col_3^2 + col_4^2 + col_5^2 + col_6^2) AS nrm
   FROM picked_rows WHERE col_1 IS NOT NULL AND col_2 IS NOT NULL AND col_3 IS NOT NULL AND col_4 IS NOT NULL AND col_5 IS NOT NULL AND col_6 IS NOT NULL),
    pr AS (SELECT a.file_name, count(*) AS pairs,
       sum(CASE WHEN a.nrm = 0 OR b.nrm = 0 THEN 1
                ELSE 1 - (a.col_1*b.col_1 + a.col_2*b.col_2 + a.col_3*b.col_3 + a.col_4*b.col_4 + a.col_5*b.col_5 + a.col_6*b.col_6) / (a.nrm * b.nrm) END) AS s
FROM u a JOIN u b ON a.file_name = b.file_name AND a.k < b.k GROUP BY a.file_name)
    SELECT f.file_name, (SELECT count(*) FROM u WHERE u.file_name = f.file_name) AS usable,
           coalesce(pr.s / pr.pairs, 0.0) AS diversity
    FROM (SELECT DISTINCT file_name FROM picked_rows) f LEFT JOIN pr ON f.file_name = pr.file_name
