-- with: workload_clauses
-- Canonical texts with distinct ids and valid lines (repeats included).
SELECT t.canonical, count(DISTINCT r.q_id) AS queries, count(*) AS lines
FROM rline r JOIN vtext t ON r.q_id = t.q_id AND r.cnd = t.cnd WHERE r.valid GROUP BY t.canonical
