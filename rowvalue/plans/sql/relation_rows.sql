-- Shared definitions for relation queries, written for DuckDB over a view named tuples.
--   rel   one row per distinct row_id
--   vc    distinct complete feature vectors with the number of rows holding each
WITH rel AS (
  SELECT row_id, any_value(col_1) AS col_1, any_value(col_2) AS col_2, any_value(col_3) AS col_3,
         any_value(col_4) AS col_4, any_value(col_5) AS col_5, any_value(col_6) AS col_6
  FROM tuples WHERE row_id IS NOT NULL GROUP BY row_id
),
vc AS (
  SELECT col_1, col_2, col_3, col_4, col_5, col_6, count(*) AS c FROM rel
  WHERE col_1 IS NOT NULL AND col_2 IS NOT NULL AND col_3 IS NOT NULL
    AND col_4 IS NOT NULL AND col_5 IS NOT NULL AND col_6 IS NOT NULL
  GROUP BY ALL
),
-- brute force: every complete vector against every other, identical vectors excluded
dis AS (
  SELECT a.col_1, a.col_2, a.col_3, a.col_4, a.col_5, a.col_6,
         sum(b.c * sqrt((a.col_1 - b.col_1) ^ 2 + (a.col_2 - b.col_2) ^ 2 + (a.col_3 - b.col_3) ^ 2
                      + (a.col_4 - b.col_4) ^ 2 + (a.col_5 - b.col_5) ^ 2 + (a.col_6 - b.col_6) ^ 2))
         / nullif(sum(CASE WHEN a.col_1 <> b.col_1 OR a.col_2 <> b.col_2 OR a.col_3 <> b.col_3
                             OR a.col_4 <> b.col_4 OR a.col_5 <> b.col_5 OR a.col_6 <> b.col_6
                           THEN b.c ELSE 0 END), 0) AS dissim
  FROM vc a, vc b
  GROUP BY a.col_1, a.col_2, a.col_3, a.col_4, a.col_5, a.col_6
)
