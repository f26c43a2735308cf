-- with: relation_rows
-- One row per distinct row_id with its features as stored.
SELECT row_id, col_1, col_2, col_3, col_4, col_5, col_6 FROM rel
