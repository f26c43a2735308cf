-- with: relation_rows
-- Bounds from the mean vector and the summed population variance.
, p AS (SELECT * FROM rel WHERE col_1 IS NOT NULL AND col_2 IS NOT NULL AND col_3 IS NOT NULL AND col_4 IS NOT NULL AND col_5 IS NOT NULL AND col_6 IS NOT NULL),
s AS (SELECT count(*) AS n, avg(col_1) m1, avg(col_2) m2, avg(col_3) m3, avg(col_4) m4, avg(col_5) m5, avg(col_6) m6,
             var_pop(col_1) + var_pop(col_2) + var_pop(col_3) + var_pop(col_4) + var_pop(col_5) + var_pop(col_6) AS v FROM p),
d AS (SELECT p.row_id, sqrt((p.col_1-m1)^2 + (p.col_2-m2)^2 + (p.col_3-m3)^2 + (p.col_4-m4)^2 + (p.col_5-m5)^2 + (p.col_6-m6)^2) AS dm,
             s.n, s.v, vc.c FROM p, s, vc
      WHERE p.col_1 = vc.col_1 AND p.col_2 = vc.col_2 AND p.col_3 = vc.col_3 AND p.col_4 = vc.col_4 AND p.col_5 = vc.col_5 AND p.col_6 = vc.col_6)
SELECT row_id, CASE WHEN c < n THEN dm * n / (n - c) END AS lower, CASE WHEN c < n THEN sqrt(dm * dm + v) * n / (n - c) END AS upper FROM d
