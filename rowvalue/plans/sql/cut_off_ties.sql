-- with: workload_clauses
-- The top-500 cut-off and the ties around it.
SELECT c.cutoff, (SELECT count(*) FROM popall WHERE pop > c.cutoff) AS above,
       (SELECT count(*) FROM popall WHERE pop = c.cutoff) AS tied,
       least(500, (SELECT count(*) FROM popall WHERE pop >= c.cutoff)) - (SELECT count(*) FROM popall WHERE pop > c.cutoff) AS kept_tied
FROM (SELECT min(pop) AS cutoff FROM (SELECT pop FROM popall ORDER BY pop DESC LIMIT 500)) c
