-- with: workload_clauses
-- The 100 rows whose popularity rose most from February to March 2026 (UTC, by issue time).
, feb AS (SELECT DISTINCT q_id, cnd FROM rline
          WHERE valid AND issued_at >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND issued_at < TIMESTAMPTZ '2026-03-01 00:00:00+00'),
mar AS (SELECT DISTINCT q_id, cnd FROM rline
          WHERE valid AND issued_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND issued_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'),
pf AS (SELECT c.row_id, count(DISTINCT c.q_id) AS p FROM chit c JOIN feb w ON c.q_id = w.q_id AND c.cnd = w.cnd GROUP BY 1),
pm AS (SELECT c.row_id, count(DISTINCT c.q_id) AS p FROM chit c JOIN mar w ON c.q_id = w.q_id AND c.cnd = w.cnd GROUP BY 1)
SELECT r.row_id, coalesce(pf.p, 0) AS pop_feb, coalesce(pm.p, 0) AS pop_mar, coalesce(pm.p, 0) - coalesce(pf.p, 0) AS change
FROM rel r LEFT JOIN pf ON r.row_id = pf.row_id LEFT JOIN pm ON r.row_id = pm.row_id
ORDER BY change DESC, r.row_id LIMIT 100
