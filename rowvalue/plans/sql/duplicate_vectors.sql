-- with: relation_rows
-- Complete vectors held by at least two distinct rows.
SELECT col_1, col_2, col_3, col_4, col_5, col_6, count(*) AS rows, min(row_id) AS first_row_id
FROM rel WHERE col_1 IS NOT NULL AND col_2 IS NOT NULL AND col_3 IS NOT NULL AND col_4 IS NOT NULL AND col_5 IS NOT NULL AND col_6 IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
