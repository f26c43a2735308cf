-- with: selection_files
-- Rows of the evaluated files, labelled by method.
SELECT split_part(file_name, '_', 1) AS method, file_name, row_id, col_1, col_2, col_3, col_4, col_5, col_6, pop, importance FROM sel
