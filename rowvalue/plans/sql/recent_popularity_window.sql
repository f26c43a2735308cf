-- with: workload_clauses
-- Top 500 rows by popularity among lines issued in [2026-03-18, 2026-04-01) UTC.
, win AS (SELECT DISTINCT q_id, cnd FROM rline
          WHERE valid AND issued_at >= TIMESTAMPTZ '2026-03-18 00:00:00+00' AND issued_at < TIMESTAMPTZ '2026-04-01 00:00:00+00')
SELECT r.row_id, count(DISTINCT c.q_id) AS pop_recent
FROM rel r LEFT JOIN (SELECT c.* FROM chit c JOIN win w ON c.q_id = w.q_id AND c.cnd = w.cnd) c ON r.row_id = c.row_id
GROUP BY r.row_id ORDER BY pop_recent DESC, r.row_id LIMIT 500
