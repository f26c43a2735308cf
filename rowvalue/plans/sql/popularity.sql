-- with: workload_clauses
-- Popularity: distinct query ids with a valid line that holds on the row, 0 for none.
SELECT r.row_id, count(DISTINCT h.q_id) AS pop
FROM rel r LEFT JOIN hit h ON r.row_id = h.row_id
GROUP BY r.row_id
