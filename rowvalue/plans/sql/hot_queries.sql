-- with: workload_clauses
-- The 20 canonical texts with the most distinct ids, ties by text.
SELECT canonical, queries, lines, CAST(row_number() OVER (ORDER BY queries DESC, canonical) AS INTEGER) AS rank FROM (
SELECT t.canonical, count(DISTINCT r.q_id) AS queries, count(*) AS lines
FROM rline r JOIN vtext t ON r.q_id = t.q_id AND r.cnd = t.cnd WHERE r.valid GROUP BY t.canonical)
ORDER BY queries DESC, canonical LIMIT 20
