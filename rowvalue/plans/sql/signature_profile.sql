-- with: workload_clauses
-- Per signature: distinct ids, valid lines with repeats, distinct canonical texts.
SELECT t.signature, count(DISTINCT r.q_id) AS queries, count(*) AS lines, count(DISTINCT t.canonical) AS texts
FROM rline r JOIN vtext t ON r.q_id = t.q_id AND r.cnd = t.cnd WHERE r.valid GROUP BY t.signature
