-- with: workload_clauses
-- Per id with a valid line: distinct rows returned and valid lines (repeats included).
SELECT v.q_id, coalesce(m.matched, 0) AS matched, v.lines FROM
  (SELECT q_id, count(*) AS lines FROM rline WHERE valid GROUP BY q_id) v
  LEFT JOIN (SELECT q_id, count(DISTINCT row_id) AS matched FROM hit GROUP BY q_id) m ON v.q_id = m.q_id
