-- with: workload_clauses
-- Per client (trimmed, lower case source): lines, ids, bad lines, mean distinct clauses of valid lines.
SELECT lower(regexp_replace(r.source, '^[ \t]+|[ \t]+$', '', 'g')) AS client, count(*) AS lines,
       count(DISTINCT r.q_id) AS queries, count(*) FILTER (WHERE NOT r.valid) AS invalid,
       avg(t.n) FILTER (WHERE r.valid) AS mean_clauses
FROM rline r LEFT JOIN vtext t ON r.q_id = t.q_id AND r.cnd = t.cnd
GROUP BY 1
