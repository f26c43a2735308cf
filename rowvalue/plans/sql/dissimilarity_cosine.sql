-- with: relation_rows
-- Mean cosine distance to every complete row, itself included (zero vector: 1).
, u AS (SELECT row_id, CASE WHEN nrm > 0 THEN col_1 / nrm ELSE 0 END u1, CASE WHEN nrm > 0 THEN col_2 / nrm ELSE 0 END u2,
              CASE WHEN nrm > 0 THEN col_3 / nrm ELSE 0 END u3, CASE WHEN nrm > 0 THEN col_4 / nrm ELSE 0 END u4,
              CASE WHEN nrm > 0 THEN col_5 / nrm ELSE 0 END u5, CASE WHEN nrm > 0 THEN col_6 / nrm ELSE 0 END u6
       FROM (SELECT *, sqrt(col_1^2 + col_2^2 + col_3^2 + col_4^2 + col_5^2 + col_6^2) AS nrm FROM rel WHERE col_1 IS NOT NULL AND col_2 IS NOT NULL AND col_3 IS NOT NULL AND col_4 IS NOT NULL AND col_5 IS NOT NULL AND col_6 IS NOT NULL)),
    cvc AS (SELECT u1, u2, u3, u4, u5, u6, count(*) AS c FROM u GROUP BY ALL),
    -- brute force over distinct unit vectors: mean of 1 - cosine to every complete row
    cdis AS (SELECT a.u1, a.u2, a.u3, a.u4, a.u5, a.u6,
                    sum(b.c * (1 - (a.u1*b.u1 + a.u2*b.u2 + a.u3*b.u3 + a.u4*b.u4 + a.u5*b.u5 + a.u6*b.u6))) / sum(b.c) AS dissim
             FROM cvc a, cvc b GROUP BY ALL),
    cos AS (SELECT u.row_id, d.dissim FROM u JOIN cdis d ON u.u1 = d.u1 AND u.u2 = d.u2 AND u.u3 = d.u3 AND u.u4 = d.u4 AND u.u5 = d.u5 AND u.u6 = d.u6)
SELECT r.row_id, c.dissim FROM rel r LEFT JOIN cos c ON r.row_id = c.row_id
