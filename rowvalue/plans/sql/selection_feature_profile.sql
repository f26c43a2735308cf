-- with: relation_rows
-- Each evaluated file's feature means against the relation's.
, s AS (SELECT * FROM picked_rows WHERE position('/' IN file_name) = 0 AND suffix(file_name, '.csv') AND position('timing' IN lower(file_name)) = 0),
k AS (UNPIVOT (SELECT file_name, col_1, col_2, col_3, col_4, col_5, col_6 FROM s) ON col_1, col_2, col_3, col_4, col_5, col_6 INTO NAME "column" VALUE v),
a AS (UNPIVOT (SELECT col_1, col_2, col_3, col_4, col_5, col_6 FROM rel) ON col_1, col_2, col_3, col_4, col_5, col_6 INTO NAME "column" VALUE v),
files AS (SELECT DISTINCT file_name FROM s),
cols AS (SELECT unnest(['col_1','col_2','col_3','col_4','col_5','col_6']) AS "column")
SELECT f.file_name, c."column", km.m AS kept_mean, am.m AS all_mean, km.m - am.m AS gap
FROM files f CROSS JOIN cols c
LEFT JOIN (SELECT file_name, "column", avg(v) AS m FROM k GROUP BY ALL) km ON km.file_name = f.file_name AND km."column" = c."column"
LEFT JOIN (SELECT "column", avg(v) AS m FROM a GROUP BY ALL) am ON am."column" = c."column"
