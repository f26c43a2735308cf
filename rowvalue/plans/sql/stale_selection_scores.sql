-- with: workload_clauses
-- Saved rows of evaluated files whose pop differs from today's or whose row is gone.
SELECT s.file_name, s.row_id, s.pop AS saved_pop, p.pop AS current_pop
FROM picked_rows s LEFT JOIN popall p ON s.row_id = p.row_id
WHERE (position('/' IN s.file_name) = 0 AND suffix(s.file_name, '.csv') AND position('timing' IN lower(s.file_name)) = 0) AND (p.pop IS NULL OR p.pop <> s.pop)
