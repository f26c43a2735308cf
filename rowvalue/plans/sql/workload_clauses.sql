-- with: relation_rows
-- Shared definitions for the workload queries, written for DuckDB over views named
-- tuples and query_log.  A line is identified by (q_id, conds); identical lines
-- share their validity and their matches.
--   rel      one row per distinct row_id
--   tok      kept tokens of each line with position, trimmed name and value
--   badtok   tokens whose name is not queryable or whose value is not a decimal
--   vline    valid lines, with the number of distinct clauses n
--   vclause  distinct (line, name, value) clauses of valid lines
--   cells    the relation unpivoted to (row_id, name, value), nulls left out
-- (continues the relation definitions: rel, vc, dis)
, line AS (
  SELECT DISTINCT q_id, coalesce(conds, '') AS cnd FROM query_log
),
rawtok AS (
  SELECT q_id, cnd,
         regexp_replace(t.tok, '^[ \t]+|[ \t]+$', '', 'g') AS tok, t.pos
  FROM line,
       LATERAL (SELECT unnest(string_split(cnd, ';')) AS tok,
                       generate_subscripts(string_split(cnd, ';'), 1) AS pos) t
),
tok AS (
  SELECT q_id, cnd, pos, tok,
         regexp_replace(tok[1:strpos(tok, '=') - 1], '^[ \t]+|[ \t]+$', '', 'g') AS name,
         regexp_replace(tok[strpos(tok, '=') + 1:], '^[ \t]+|[ \t]+$', '', 'g') AS val
  FROM rawtok WHERE strpos(tok, '=') > 0
),
badtok AS (
  SELECT q_id, cnd, pos, tok,
         CASE WHEN lower(name) NOT IN ('row_id','col_1','col_2','col_3','col_4','col_5','col_6')
              THEN 'unknown_column' ELSE 'bad_value' END AS reason
  FROM tok
  WHERE lower(name) NOT IN ('row_id','col_1','col_2','col_3','col_4','col_5','col_6')
     OR NOT regexp_full_match(val, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
),
vclause AS (
  SELECT DISTINCT t.q_id, t.cnd, lower(t.name) AS name, CAST(t.val AS DOUBLE) + 0.0 AS v
  FROM tok t ANTI JOIN badtok b ON t.q_id = b.q_id AND t.cnd = b.cnd
),
vline AS (
  SELECT l.q_id, l.cnd, count(c.name) AS n
  FROM line l ANTI JOIN badtok b ON l.q_id = b.q_id AND l.cnd = b.cnd
  LEFT JOIN vclause c ON l.q_id = c.q_id AND l.cnd = c.cnd
  GROUP BY l.q_id, l.cnd
),
cells AS (
  SELECT row_id, name, v FROM (
    UNPIVOT (SELECT row_id, CAST(row_id AS DOUBLE) AS row_id_v, col_1, col_2, col_3, col_4, col_5, col_6 FROM rel)
    ON row_id_v, col_1, col_2, col_3, col_4, col_5, col_6 INTO NAME name VALUE v
  ) u(row_id, name, v)
),
cells2 AS (
  SELECT row_id, CASE WHEN name = 'row_id_v' THEN 'row_id' ELSE name END AS name, v + 0.0 AS v FROM cells
),
-- (row_id, q_id, cnd) for every valid line that holds on the row
chit AS (
  SELECT m.row_id, m.q_id, m.cnd FROM (
    SELECT c.row_id, v.q_id, v.cnd, count(*) AS k
    FROM vclause v JOIN cells2 c ON v.name = c.name AND v.v = c.v
    GROUP BY c.row_id, v.q_id, v.cnd
  ) m JOIN vline l ON m.q_id = l.q_id AND m.cnd = l.cnd AND m.k = l.n
  UNION ALL
  SELECT r.row_id, l.q_id, l.cnd FROM rel r JOIN vline l ON l.n = 0
),
hit AS (SELECT DISTINCT row_id, q_id FROM chit),
-- canonical text and signature of each distinct valid line
vtext AS (
  SELECT l.q_id, l.cnd, l.n,
         coalesce(string_agg(c.name || '=' || CASE WHEN c.v = floor(c.v) THEN CAST(CAST(c.v AS BIGINT) AS VARCHAR)
                                                   ELSE CAST(c.v AS VARCHAR) END, ';' ORDER BY c.name, c.v), '') AS canonical,
         coalesce(array_to_string(list_sort(list_distinct(list(c.name))), ','), '') AS signature
  FROM vline l LEFT JOIN vclause c ON l.q_id = c.q_id AND l.cnd = c.cnd
  GROUP BY l.q_id, l.cnd, l.n
),
-- every log line, repeats included, with its validity
rline AS (
  SELECT q.*, coalesce(q.conds, '') AS cnd,
         NOT EXISTS (SELECT 1 FROM badtok b WHERE b.q_id = q.q_id AND b.cnd = coalesce(q.conds, '')) AS valid
  FROM query_log q
),
popall AS (
  SELECT r.row_id, count(DISTINCT h.q_id) AS pop FROM rel r LEFT JOIN hit h ON r.row_id = h.row_id GROUP BY r.row_id
)
