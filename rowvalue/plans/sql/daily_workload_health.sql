-- with: workload_clauses
-- Per UTC day of issue: lines, repeats, empty, invalid and late lines.
SELECT CAST(timezone('UTC', issued_at) AS DATE) AS day, count(*) AS lines,
       count(*) - count(DISTINCT (q_id, conds, issued_at)) AS repeated,
       count(*) FILTER (WHERE conds IS NULL OR regexp_full_match(conds, '[ \t]*')) AS empty,
       count(*) FILTER (WHERE NOT valid) AS invalid,
       count(*) FILTER (WHERE epoch_us(logged_at) - epoch_us(issued_at) > 3600000000) AS late
FROM rline GROUP BY 1
