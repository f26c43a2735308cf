-- with: workload_clauses
-- Distinct ids constraining each column to each value.
SELECT name AS "column", v AS value, count(DISTINCT q_id) AS queries FROM vclause GROUP BY name, v
