-- with: workload_clauses
-- Rows on which every clause of ' COL_3 = 7.0 ;;junk;col_5=0' holds.
SELECT row_id, col_1, col_2, col_3, col_4, col_5, col_6 FROM rel WHERE col_3 = 7 AND col_5 = 0
