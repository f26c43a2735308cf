-- with: workload_clauses
-- Bad lines once per (q_id, conds, issued_at), with the first bad token.
SELECT DISTINCT q.q_id, q.conds, q.issued_at, b.reason, b.tok AS token
FROM query_log q JOIN (SELECT q_id, cnd, arg_min(reason, pos) AS reason, arg_min(tok, pos) AS tok FROM badtok GROUP BY q_id, cnd) b
  ON q.q_id = b.q_id AND coalesce(q.conds, '') = b.cnd
