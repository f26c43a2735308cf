-- with: workload_clauses
-- Rows that no valid line with at least one clause returns.
SELECT row_id, col_1, col_2, col_3, col_4, col_5, col_6 FROM rel
WHERE row_id NOT IN (SELECT c.row_id FROM chit c JOIN vline l ON c.q_id = l.q_id AND c.cnd = l.cnd WHERE l.n > 0)
