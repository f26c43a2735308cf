-- with: workload_clauses
-- Rows per popularity value.
SELECT pop, count(*) AS rows FROM popall GROUP BY pop
