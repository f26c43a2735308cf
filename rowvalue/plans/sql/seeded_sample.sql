-- with: relation_rows
-- Distinct rows whose md5('42:<row_id>') prefix falls below 10%.
SELECT row_id, col_1, col_2, col_3, col_4, col_5, col_6 FROM rel WHERE CAST(('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.1
